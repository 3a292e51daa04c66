SELECT student_id, rubric_version, wave, department, total,
    rank() OVER (PARTITION BY student_id, rubric_version, wave ORDER BY total DESC)::INT AS rank,
    CASE WHEN total >= 45 THEN 'strong' WHEN total >= 30 THEN 'moderate' ELSE 'lower' END AS tier,
    percent_rank() OVER (PARTITION BY rubric_version, wave, department ORDER BY total) AS percentile
FROM score_questionnaire
