SELECT student_id, model_name, student.gpa AS gpa,
    count(code)::INT AS graded_courses, count(registration_id)::INT AS courses_matched
FROM first_registrations
CROSS JOIN model_registry
LEFT JOIN (SELECT DISTINCT model_name, code FROM model_inputs WHERE suffix = 'grade' AND code <> '') USING (model_name)
LEFT JOIN latest_attempt USING (student_id, code)
GROUP BY ALL
