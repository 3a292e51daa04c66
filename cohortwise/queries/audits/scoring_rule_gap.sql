WITH gaps (feature, gap) AS (
    SELECT lower(code) || '_registered', 1
    FROM latest_attempt
    WHERE code = upper(code) AND coalesce(grade, '') = '' AND coalesce(points, termwork, examwork, result) IS NULL
    UNION ALL
    SELECT 'gpa', -(SELECT coalesce(median(gpa), 0) FROM impute_gpa_median WHERE NOT imputed)
    FROM first_registrations
    WHERE student.gpa IS NULL
)
SELECT feature, (SELECT count(*) FROM first_registrations) AS students, count(*) FILTER (gap <> 0) AS affected,
    coalesce(sum(gap), 0) / (SELECT count(*) FROM first_registrations) AS mean_gap
FROM variance_filter
LEFT JOIN gaps USING (feature)
GROUP BY feature
