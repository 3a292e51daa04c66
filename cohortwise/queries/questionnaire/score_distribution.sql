SELECT coalesce(cohort, 0) AS cohort, department, count(*) AS students, avg(total) AS mean, stddev_samp(total) AS sd,
    min(total) AS minimum, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
    quantile_cont(total, 0.75) AS q3, max(total) AS maximum, count(*) FILTER (total >= 45) AS strong,
    count(*) FILTER (total >= 30 AND total < 45) AS moderate, count(*) FILTER (total < 30) AS lower
FROM score_questionnaire
LEFT JOIN declarations USING (student_id)
WHERE is_latest
GROUP BY 1, 2
