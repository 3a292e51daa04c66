WITH members AS (
    SELECT *, unnest([CASE WHEN total >= 45 THEN 'high' ELSE 'lower' END, 'all']) AS match_group
    FROM score_questionnaire
    JOIN coded_declarations USING (student_id)
    WHERE is_latest AND department = declared
)
SELECT rubric_version, match_group, count(*) AS students, count(satisfaction) AS rated,
    avg(satisfaction) AS mean_satisfaction, avg(regret::INT) AS regret_rate,
    nullif(corr(total, satisfaction), 'NaN') AS correlation
FROM members
GROUP BY ALL
