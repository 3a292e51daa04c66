-- The first answer of each id in every question.
SELECT rubric_version, question_id, answer.id AS answer_id, answer.scores AS scores
FROM (SELECT *, generate_subscripts(answers, 1) AS place, unnest(answers) AS answer FROM rubric_questions)
WHERE answer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rubric_version, question_id, answer_id ORDER BY place) = 1
