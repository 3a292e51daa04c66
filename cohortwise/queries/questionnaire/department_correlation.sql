WITH ranks AS (
    SELECT student_id, rubric_version, department,
        rank() OVER (PARTITION BY rubric_version, department ORDER BY total)
            + (count(*) OVER (PARTITION BY rubric_version, department, total) - 1) / 2 AS mean_rank
    FROM score_questionnaire
    WHERE is_latest
)
SELECT rubric_version, a.department AS department_a, b.department AS department_b, count(*) AS students,
    nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS rho, coalesce(round(rho, 9) > 0.8, false) AS flagged
FROM ranks AS a
JOIN ranks AS b USING (student_id, rubric_version)
WHERE a.department < b.department
GROUP BY 1, 2, 3
