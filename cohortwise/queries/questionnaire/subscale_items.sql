-- The item values of every subscale in complete first sittings, next to the subscale's sum.
WITH subscales (department, numbers) AS (
    VALUES ('AI', [2, 6, 8, 12, 16, 20]), ('CS', [1, 3, 5, 7, 11, 14, 17]), ('DS', [2, 6, 12, 15, 19]),
        ('IS', [11, 13, 15, 17, 19]), ('IT', [4, 9, 10, 13, 18])
)
SELECT student_id, rubric_version, department, number, question_id, coalesce(points, 0) AS value,
    round(sum(value) OVER (PARTITION BY student_id, rubric_version, department), 9) AS total
FROM (SELECT student_id, rubric_version, wave FROM sitting_progress WHERE complete AND wave = 1)
CROSS JOIN (SELECT department, number, 'Q' || number AS question_id FROM subscales, unnest(numbers) AS n (number))
LEFT JOIN score_answers USING (student_id, rubric_version, wave, question_id, department)
