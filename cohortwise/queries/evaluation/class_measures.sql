-- Precision, recall and F1 of every class that is actual or predicted.
WITH counted AS (
    SELECT model_name, class_name, count(*) FILTER (actual = class_name AND predicted = class_name) AS hits,
        count(*) FILTER (predicted = class_name) AS predictions, count(*) FILTER (actual = class_name) AS support
    FROM (SELECT DISTINCT model_name, unnest([actual, predicted]) AS class_name FROM match_predictions)
    JOIN match_predictions USING (model_name)
    GROUP BY ALL
)
SELECT model_name, class_name, hits / greatest(predictions, 1) AS "precision", hits / greatest(support, 1) AS recall,
    2 * hits / (predictions + support) AS f1, support
FROM counted
