SELECT id, coalesce(seq, 0) AS seq, program, min_gpa, gpa, total, max_total, percentage,
    attempts.* EXCLUDE (response_id, seq, source_id),
    CASE WHEN NOT accepted THEN outcome END AS error,
    CASE WHEN NOT accepted THEN chosen.source_id END AS failed_source_id
FROM chosen_responses AS chosen
LEFT JOIN unwrap_payloads AS attempts ON attempts.response_id = chosen.response_id
