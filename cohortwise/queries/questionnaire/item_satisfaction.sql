SELECT rubric_version, question_id, count(*) AS students, avg(points) AS mean_points,
    nullif(corr(points, satisfaction), 'NaN') AS correlation
FROM score_answers
JOIN score_questionnaire USING (student_id, rubric_version, wave, department)
JOIN coded_declarations USING (student_id)
WHERE is_latest AND department = declared AND satisfaction IS NOT NULL
GROUP BY ALL
