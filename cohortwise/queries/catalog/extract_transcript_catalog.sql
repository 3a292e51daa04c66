WITH firsts AS (
    SELECT *
    FROM read_transcript_files
    WHERE trim(program, :white_space) IN (SELECT program FROM program_counts WHERE catalog_match)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY id, seq) = 1
)
SELECT code, name, NULL::VARCHAR AS arabicname, credit_hours AS credithours, type, level, term,
    NULL::VARCHAR AS coursedescription, row_number() OVER (ORDER BY code)::INT AS position
FROM firsts
