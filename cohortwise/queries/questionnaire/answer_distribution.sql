WITH favourites AS (
    SELECT rubric_version, question_id, answer_id, list(department ORDER BY department) AS codes
    FROM (
        SELECT *
        FROM load_rubric
        WHERE declared AND points > 0
        QUALIFY points = max(points) OVER (PARTITION BY rubric_version, question_id, answer_id)
    )
    GROUP BY ALL
), choices AS (
    SELECT student_id, rubric_version, question_id, answer_id, declared AS code
    FROM final_answers
    SEMI JOIN (SELECT * FROM score_questionnaire WHERE is_latest) USING (student_id, rubric_version, wave)
    LEFT JOIN coded_declarations USING (student_id)
)
SELECT rubric_version, question_id, answer_id, coalesce(array_to_string(codes, ','), '') AS favoured,
    count(student_id) AS chosen, count(code) AS declared,
    count(*) FILTER (list_contains(codes, code)) / nullif(declared, 0) AS hit_rate,
    chosen / nullif(sum(chosen) OVER (PARTITION BY rubric_version, question_id), 0) AS share
FROM rubric_answers
LEFT JOIN favourites USING (rubric_version, question_id, answer_id)
LEFT JOIN choices USING (rubric_version, question_id, answer_id)
GROUP BY rubric_version, question_id, answer_id, codes
