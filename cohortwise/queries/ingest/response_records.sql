-- One row per record of a response.
SELECT response_id, source_id, generate_subscripts(records, 1)::INT AS seq, unnest(records) AS record
FROM parsed_responses
