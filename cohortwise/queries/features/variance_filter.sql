SELECT feature, avg(value) AS mean, var_pop(value) AS variance, variance > 0.001 AS kept
FROM feature_values
GROUP BY feature
