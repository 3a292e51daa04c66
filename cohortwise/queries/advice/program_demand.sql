SELECT model_name, coalesce(cohort, 0) AS cohort, department, count(*) AS scored,
    count(*) FILTER (rank = 1) AS recommended, sum(combined) AS expected,
    count(*) FILTER (outcomes.declared = department) AS declared,
    count(*) FILTER (outcomes.declared = department AND rank = 1) AS followed
FROM blend_scores
LEFT JOIN coded_declarations AS outcomes USING (student_id)
GROUP BY 1, 2, 3
