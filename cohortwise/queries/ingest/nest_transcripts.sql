SELECT *
FROM student_profiles
JOIN (
    SELECT student_id, count(*)::INT AS course_count,
        string_agg(coalesce(code, ''), '|' ORDER BY registration_id) AS codes,
        string_agg(coalesce(grade, ''), '|' ORDER BY registration_id) AS grades
    FROM flatten_registrations
    GROUP BY student_id
) USING (student_id)
