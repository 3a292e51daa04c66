SELECT response_id, source_id, outcome, accepted, len(records)::INT AS record_count,
    CASE WHEN outcome LIKE 'http-%' OR outcome = 'invalid-json' THEN left(body, 1000) END AS raw_text
FROM parsed_responses
