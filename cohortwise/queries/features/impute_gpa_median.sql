SELECT id, coalesce(number, median(number) OVER (), 0) AS gpa, number IS NULL AS imputed
FROM grade_sheets
LEFT JOIN (SELECT id, number FROM filled_cells WHERE column_name = 'gpa') USING (id)
