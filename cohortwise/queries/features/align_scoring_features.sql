SELECT student_id, model_name, position, feature,
    coalesce(
        value,
        CASE lower(trim(feature, :white_space))
            WHEN 'gpa' THEN student.gpa
            WHEN 'total' THEN student.total
            WHEN 'grade4totalcourses' THEN student.grade4totalcourses
            WHEN 'percentage' THEN student.percentage
        END,
        0
    ) AS value
FROM first_registrations
CROSS JOIN model_inputs
LEFT JOIN scoring_marks USING (student_id, code, suffix)
