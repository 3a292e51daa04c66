WITH cells AS (
    SELECT *, dense_rank() OVER (ORDER BY code) AS code_position FROM last_entries WHERE early AND NOT humanities
)
SELECT students.id, coalesce(code_position, 0)::INT AS code_position, code, grade, points, termwork, examwork, result,
    gpa, min_gpa, program, (SELECT 5 * count(DISTINCT code) + 4 FROM cells)::INT AS width
FROM eligible_students AS students
LEFT JOIN cells ON cells.id = students.id AND marked
