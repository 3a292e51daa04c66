-- The labelled grade sheets.
SELECT id, trim(cell, :white_space) AS program FROM filled_cells WHERE column_name = 'program' AND program <> ''
