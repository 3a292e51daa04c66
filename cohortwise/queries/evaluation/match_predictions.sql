WITH ranked AS (
    SELECT student_id, model_name, department, probability, declared,
        row_number() OVER (own ORDER BY round(probability, 9) DESC, department) AS place,
        row_number() OVER (own ORDER BY round(probability, 9) DESC, department DESC) AS rank
    FROM standardize_labels
    JOIN coded_declarations USING (student_id)
    WHERE declared IS NOT NULL
    WINDOW own AS (PARTITION BY student_id, model_name)
)
SELECT student_id, model_name, declared AS actual,
    max(department) FILTER (place = 1) AS predicted,
    max(probability) FILTER (place = 1) AS confidence,
    coalesce(max(probability) FILTER (department = declared), 0) AS actual_probability,
    (max(rank) FILTER (department = declared))::INT AS actual_rank
FROM ranked
GROUP BY student_id, model_name, declared
