SELECT student_id, rubric_version, wave, department, total, share, answered, complete
FROM score_questionnaire
JOIN sitting_progress USING (student_id, rubric_version, wave)
