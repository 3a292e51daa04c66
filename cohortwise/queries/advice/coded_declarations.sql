-- Declarations with department codes, and cohort 0 for an unknown one.
SELECT declarations.* REPLACE (coalesce(cohort, 0) AS cohort), own.code AS declared, advisor.code AS advised
FROM declarations
LEFT JOIN label_codes AS own ON own.label = declared_program
LEFT JOIN label_codes AS advisor ON advisor.label = advisor_pick
