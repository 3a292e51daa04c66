WITH picks AS (
    SELECT model_name, model_percent::INT AS model_percent, department = declared AS hit
    FROM blend_scores
    JOIN coded_declarations USING (student_id)
    CROSS JOIN range(0, 101, 10) AS weights (model_percent)
    WHERE mode = 'combined' AND declared IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY student_id, model_name, model_percent
        ORDER BY round(model_percent / 100 * model_score + (1 - model_percent / 100) * questionnaire_score, 9) DESC,
            department
    )
)
SELECT model_name, model_percent, count(*) AS cases, count(*) FILTER (hit) AS hits, hits / cases AS accuracy,
    row_number() OVER (PARTITION BY model_name ORDER BY hits DESC, abs(model_percent - 50), model_percent) = 1 AS best
FROM picks
GROUP BY model_name, model_percent
