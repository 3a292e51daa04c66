WITH by_model AS (
    SELECT student_id, model_name, department AS model_top, probability
    FROM standardize_labels
    QUALIFY row_number() OVER (PARTITION BY student_id, model_name ORDER BY round(probability, 9) DESC, department) = 1
), by_answers AS (
    SELECT student_id, department AS questionnaire_top, share
    FROM score_questionnaire
    WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY round(share, 9) DESC, department) = 1
)
SELECT student_id, model_name, mode, model_top, probability AS model_score,
    questionnaire_top, share AS questionnaire_score, department AS recommended, combined AS score
FROM blend_scores
JOIN by_model USING (student_id, model_name)
LEFT JOIN by_answers USING (student_id)
WHERE rank = 1
