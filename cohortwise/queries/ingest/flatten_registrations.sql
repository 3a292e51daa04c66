SELECT DISTINCT registration_id, student_id,
    trim(course.code, :white_space) AS code,
    trim(course.name, :white_space) AS name,
    course.numofhours AS credit_hours,
    trim(course.level.name, :white_space) AS level,
    trim(course.term.name, :white_space) AS term,
    trim(course.type.name, :white_space) AS type,
    trim(grade, :white_space) AS grade,
    points, termwork, examwork, result,
    trim(registrations.level.name, :white_space) AS register_level,
    trim(registrations.term.name, :white_space) AS register_term
FROM registrations
