SELECT student_id, trim(student.program.name, :white_space) AS program, student.program.mingpa AS min_gpa,
    student.gpa AS gpa, student.total AS total, student.grade4totalcourses AS max_total,
    student.percentage AS percentage
FROM registrations
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY student IS NULL, registration_id) = 1
