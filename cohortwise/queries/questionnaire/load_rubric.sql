WITH firsts AS (
    SELECT rubric_version, question_id, answer_id, score.department AS department, coalesce(score.points, 0) AS points
    FROM (SELECT *, generate_subscripts(scores, 1) AS place, unnest(scores) AS score FROM rubric_answers)
    WHERE department IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rubric_version, question_id, answer_id, department ORDER BY place) = 1
)
SELECT firsts.*, coalesce(list_contains(departments, department), false) AS declared,
    list_filter(department_codes, lambda entry: entry.code = department)[1].name AS department_name
FROM firsts
JOIN rubrics USING (rubric_version)
