SELECT course.code AS code, course.name AS name, course.arabicname AS arabicname, course.numofhours AS credithours,
    course.type.name AS type, course.level.name AS level,
    arg_min(course.term.name, registration_id) OVER (PARTITION BY course.code) AS term,
    course.coursedescription.coursedescription AS coursedescription, registration_id AS first_registration_id
FROM registrations
WHERE course.code <> ''
QUALIFY row_number() OVER (PARTITION BY course.code ORDER BY registration_id) = 1
