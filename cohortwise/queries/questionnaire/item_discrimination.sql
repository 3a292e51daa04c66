SELECT rubric_version, department, question_id, count(*) AS sittings, avg(value) AS mean_points,
    nullif(corr(value, round(total - value, 9)), 'NaN') AS correlation,
    row_number() OVER (PARTITION BY rubric_version, department ORDER BY round(correlation, 9) NULLS FIRST, number)::INT
        AS weakness_rank
FROM subscale_items
GROUP BY rubric_version, department, question_id, number
