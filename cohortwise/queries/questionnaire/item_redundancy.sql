SELECT rubric_version, department, a.question_id AS question_a, b.question_id AS question_b, count(*) AS sittings,
    nullif(corr(a.points, b.points), 'NaN') AS correlation
FROM score_answers AS a
JOIN score_answers AS b USING (student_id, rubric_version, wave, department)
WHERE a.complete AND wave = 1 AND a.question_id < b.question_id
GROUP BY ALL
