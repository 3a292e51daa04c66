WITH totals AS (
    SELECT * FROM score_questionnaire JOIN sitting_progress USING (student_id, rubric_version, wave) WHERE complete
)
SELECT rubric_version, department, count(*) AS pairs, avg(a.total) AS first_mean, avg(b.total) AS second_mean,
    nullif(corr(a.total, b.total), 'NaN') AS correlation, coalesce(round(correlation, 9) >= 0.7, false) AS passed
FROM totals AS a
JOIN totals AS b USING (student_id, rubric_version, department)
WHERE a.wave = 1 AND b.wave = 2
GROUP BY rubric_version, department
