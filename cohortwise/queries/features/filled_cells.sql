WITH cells AS (
    SELECT id, column_name, cell, trim(cell, :white_space) AS bare
    FROM grade_sheets UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    WHERE cell NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'None', 'NULL', 'null')
)
SELECT id, column_name, cell,
    CASE
        WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(bare AS DOUBLE))
        THEN TRY_CAST(bare AS DOUBLE)
    END AS number
FROM cells
