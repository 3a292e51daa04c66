WITH years AS (
    SELECT outcomes.declared AS department, year(declared_at)::INT AS year, count(*) AS declared,
        count(regret) AS answered, count(*) FILTER (regret) AS regrets, avg(regret::INT) AS regret_rate
    FROM coded_declarations AS outcomes
    WHERE outcomes.declared IS NOT NULL AND declared_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT years.*, earlier.regret_rate AS previous_rate
FROM years
LEFT JOIN years AS earlier ON earlier.department = years.department AND earlier.year = years.year - 1
