SELECT model_name, cohort, actual, predicted, count(*) AS cases,
    cases / sum(cases) OVER (PARTITION BY model_name, cohort, actual) AS share, avg(confidence) AS mean_confidence
FROM match_predictions
JOIN coded_declarations USING (student_id)
GROUP BY model_name, cohort, actual, predicted
