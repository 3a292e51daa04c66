WITH measured AS (
    SELECT model_name, count(*) AS cases, avg((predicted = actual)::INT) AS accuracy, any_value(mean_f1) AS macro_f1,
        avg(-ln(least(greatest(actual_probability, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
        count(*) FILTER (actual_rank <= 2) / cases AS top2, count(*) FILTER (actual_rank <= 3) / cases AS top3
    FROM match_predictions
    JOIN (SELECT model_name, avg(f1) AS mean_f1 FROM class_measures GROUP BY model_name) USING (model_name)
    GROUP BY model_name
)
SELECT measured.*,
    row_number() OVER (
        ORDER BY round(macro_f1, 9) DESC, round(accuracy, 9) DESC, round(log_loss, 9),
            registered_at NULLS LAST, model_name
    )::INT AS rank
FROM measured
LEFT JOIN model_registry USING (model_name)
