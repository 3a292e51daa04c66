-- The student as each student's lowest registration describes them.
SELECT student_id, student
FROM registrations
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY registration_id) = 1
