WITH bins AS (
    SELECT model_name, least(floor(round(10 * confidence, 8)), 9)::INT AS bin, count(*) AS cases,
        avg(confidence) AS mean_confidence, avg((predicted = actual)::INT) AS accuracy
    FROM match_predictions
    GROUP BY ALL
)
SELECT *, sum(cases * abs(accuracy - mean_confidence)) OVER model / sum(cases) OVER model AS calibration_error
FROM bins
WINDOW model AS (PARTITION BY model_name)
