WITH cells AS (
    SELECT id, upper(regexp_extract(column_name, '(.*)_', 1)) AS code,
        regexp_extract(column_name, '_(grade|points|termwork|examwork|result)$', 1) AS mark, cell, number
    FROM grade_sheets UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    LEFT JOIN filled_cells USING (id, column_name)
    WHERE mark <> ''
), courses AS (
    SELECT id, code, trim(max(cell) FILTER (mark = 'grade'), :white_space) AS letter,
        max(number) FILTER (mark = 'points') AS given_points,
        coalesce(max(number) FILTER (mark = 'termwork'), 0) AS termwork,
        coalesce(max(number) FILTER (mark = 'examwork'), 0) AS examwork,
        max(number) FILTER (mark = 'result') AS given_result,
        (count(cell) > 0)::INT AS registered
    FROM cells
    GROUP BY id, code
)
SELECT id, code, coalesce(ordinal, 0) AS grade, coalesce(given_points, default_points, 0) AS points,
    termwork, examwork, coalesce(given_result, termwork + examwork) AS result, registered
FROM courses
LEFT JOIN grade_scale USING (letter)
