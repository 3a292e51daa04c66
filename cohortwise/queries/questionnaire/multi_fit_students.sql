SELECT student_id, rubric_version, wave, count(*)::INT AS strong_count,
    string_agg(department, ',' ORDER BY total DESC, department) AS departments,
    max(total) AS top_total, top_total - list(total ORDER BY total DESC)[2] AS gap
FROM score_questionnaire
WHERE is_latest AND total >= 45
GROUP BY student_id, rubric_version, wave
HAVING count(*) >= 2
