SELECT student_id, model_name, code AS department, sum(probability) AS probability, count(*)::INT AS labels
FROM model_scores
JOIN label_codes USING (label)
GROUP BY ALL
