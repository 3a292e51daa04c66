SELECT student_id, rubric_version, wave, question_id, department, answer_id, coalesce(points, 0) AS points, complete
FROM sitting_progress
JOIN rubric_questions USING (rubric_version)
JOIN rubric_departments USING (rubric_version)
LEFT JOIN final_answers USING (student_id, rubric_version, wave, question_id)
LEFT JOIN load_rubric USING (rubric_version, question_id, answer_id, department)
