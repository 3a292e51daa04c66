WITH asked AS (
    SELECT student_id, model_name, department, share
    FROM (SELECT DISTINCT student_id, model_name FROM standardize_labels)
    JOIN score_questionnaire USING (student_id)
    WHERE is_latest
), blended AS (
    SELECT student_id, model_name, department,
        CASE WHEN count(share) OVER (PARTITION BY student_id) > 0 THEN 'combined' ELSE 'model_only' END AS mode,
        coalesce(probability, 0) AS model_score,
        CASE WHEN mode = 'combined' THEN coalesce(share, 0) END AS questionnaire_score,
        coalesce(0.5 * model_score + 0.5 * questionnaire_score, model_score) AS combined
    FROM standardize_labels
    FULL JOIN asked USING (student_id, model_name, department)
)
SELECT *,
    row_number() OVER (PARTITION BY student_id, model_name ORDER BY round(combined, 9) DESC, department)::INT AS rank,
    row_number() OVER (PARTITION BY student_id, model_name ORDER BY round(model_score, 9) DESC, department)::INT
        AS model_rank
FROM blended
