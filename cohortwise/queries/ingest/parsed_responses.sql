-- Every response with its outcome, its records and its root's student.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM portal_responses
), unwrapped AS (
    SELECT *,
        list_filter(
            CASE
                WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                WHEN json_type(document, '$.content') = 'ARRAY' THEN json_extract(document, '$.content[*]')
                WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
            END,
            lambda element: json_type(element) = 'OBJECT'
        ) AS objects,
        CASE
            WHEN transport_error IS NOT NULL OR status IS NULL THEN 'request-exception'
            WHEN status <> 200 THEN 'http-' || status
            WHEN document IS NULL THEN 'invalid-json'
            WHEN len(objects) > 0 THEN 'records'
            WHEN json_type(document, '$.student') = 'OBJECT' THEN 'profile-only'
            ELSE 'unexpected-structure-or-empty'
        END AS outcome
    FROM documents
)
SELECT response_id, source_id, fetched_at, body, outcome,
    outcome IN ('records', 'profile-only') AS accepted,
    CASE WHEN outcome = 'records' THEN objects ELSE [] END AS records,
    CASE outcome
        WHEN 'profile-only' THEN json_extract(document, '$.student')
        WHEN 'records' THEN
            json_extract(list_filter(objects, lambda r: json_type(r, '$.student') = 'OBJECT')[1], '$.student')
    END AS student
FROM unwrapped
