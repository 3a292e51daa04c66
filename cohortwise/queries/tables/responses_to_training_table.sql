WITH eligible AS (
    SELECT *
    FROM ingest_transcripts
    WHERE lower(regexp_replace(program, '[' || :white_space || ']+', ' ', 'g')) IN (SELECT name FROM program_names)
), cells AS (
    SELECT id, code, nullif(grade, '') AS grade, points, termwork, examwork, result,
        dense_rank() OVER (ORDER BY code) AS code_position
    FROM eligible
    WHERE code IN (
        SELECT code
        FROM build_course_catalog
        WHERE lower(trim(level, :white_space)) IN ('first level', 'second level')
            AND lower(trim(type, :white_space)) IS DISTINCT FROM 'specialization mandatory'
    )
    QUALIFY row_number() OVER (PARTITION BY id, code ORDER BY seq DESC) = 1
)
SELECT students.id, coalesce(code_position, 0)::INT AS code_position, code, grade, points, termwork, examwork, result,
    gpa, min_gpa, program, (SELECT 5 * count(DISTINCT code) + 4 FROM cells)::INT AS width
FROM (SELECT DISTINCT id, gpa, min_gpa, program FROM eligible) AS students
LEFT JOIN cells
    ON cells.id = students.id AND (grade IS NOT NULL OR coalesce(points, termwork, examwork, result) IS NOT NULL)
