SELECT id, seq, program, gpa, course.*
FROM (SELECT id, program, gpa, generate_subscripts(courses, 1)::INT AS seq, unnest(courses) AS course FROM transcripts)
WHERE course.code <> ''
