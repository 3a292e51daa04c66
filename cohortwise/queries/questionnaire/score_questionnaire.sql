WITH totals AS (
    SELECT student_id, rubric_version, wave, department, round(coalesce(sum(points), 0), 9) AS total
    FROM sitting_progress
    JOIN rubric_departments USING (rubric_version)
    LEFT JOIN score_answers USING (student_id, rubric_version, wave, department)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN sum(total) OVER sitting > 0 THEN total / sum(total) OVER sitting ELSE 1 / count(*) OVER sitting END
        AS share,
    rank() OVER (PARTITION BY student_id ORDER BY wave DESC, rubric_version DESC) = 1 AS is_latest
FROM totals
WINDOW sitting AS (PARTITION BY student_id, rubric_version, wave)
