-- Every eligible student's last entry for each course.
SELECT id, code, nullif(grade, '') AS grade, points, termwork, examwork, result,
    coalesce(grade, '') <> '' OR coalesce(points, termwork, examwork, result) IS NOT NULL AS marked,
    code IN (SELECT code FROM filter_pre_specialization) AS early,
    upper(code) LIKE 'HU%' AS humanities
FROM read_transcript_files
WHERE id IN (SELECT id FROM eligible_students)
QUALIFY row_number() OVER (PARTITION BY id, code ORDER BY seq DESC) = 1
