SELECT * EXCLUDE (recorded_at), count(*) OVER (PARTITION BY student_id, code) AS attempts
FROM coded_attempts
QUALIFY row_number() OVER (PARTITION BY student_id, code ORDER BY registration_id DESC) = 1
