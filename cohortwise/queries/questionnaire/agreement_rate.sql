WITH tops AS (
    SELECT student_id, rubric_version, department
    FROM score_questionnaire
    WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY total DESC, department) = 1
), outcomes AS (
    SELECT student_id, 'declared' AS outcome, declared AS code, 0.6::DOUBLE AS target FROM coded_declarations
    UNION ALL
    SELECT student_id, 'advisor', advised, 0.7 FROM coded_declarations
)
SELECT rubric_version, outcome, count(*) AS students, count(*) FILTER (department = code) AS matches,
    matches / students AS rate, target, rate >= target AS passed
FROM tops
JOIN outcomes USING (student_id)
WHERE code IS NOT NULL
GROUP BY rubric_version, outcome, target
