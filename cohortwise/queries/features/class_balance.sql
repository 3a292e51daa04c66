SELECT program, (row_number() OVER (ORDER BY program) - 1)::INT AS label_index, count(*) AS students,
    sum(students) OVER () / (count(*) OVER () * students) AS weight,
    greatest(2, least(4, min(students) OVER ()))::INT AS folds
FROM sheet_labels
GROUP BY program
