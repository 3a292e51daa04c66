-- The first question of each id in every version.
SELECT rubric_version, question.id AS question_id, question.answers AS answers
FROM (SELECT rubric_version, generate_subscripts(questions, 1) AS place, unnest(questions) AS question FROM rubrics)
WHERE question_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rubric_version, question_id ORDER BY place) = 1
