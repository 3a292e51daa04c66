WITH targets (metric, target) AS (
    VALUES ('declared_match', 0.6::DOUBLE), ('advisor_match', 0.7), ('min_alpha', 0.65), ('min_retest', 0.7),
        ('max_overlap', 0.8)
), measured (rubric_version, metric, value) AS (
    SELECT rubric_version, outcome || '_match', rate FROM agreement_rate
    UNION ALL SELECT rubric_version, 'min_alpha', min(alpha) FROM cronbach_alpha GROUP BY 1
    UNION ALL SELECT rubric_version, 'min_retest', min(correlation) FROM retest_stability GROUP BY 1
    UNION ALL SELECT rubric_version, 'max_overlap', max(rho) FROM department_correlation GROUP BY 1
)
SELECT rubric_version, metric, value, first_value(value) OVER (PARTITION BY metric ORDER BY rubric_version) AS baseline,
    target,
    coalesce(CASE WHEN metric = 'max_overlap' THEN round(value, 9) <= target ELSE round(value, 9) >= target END, false)
        AS passed
FROM rubrics
CROSS JOIN targets
LEFT JOIN measured USING (rubric_version, metric)
