-- The distinct registrations that have a course code.
SELECT DISTINCT student_id, trim(course.code, :white_space) AS code, registration_id, recorded_at,
    grade, points, termwork, examwork, result
FROM registrations
WHERE code <> ''
