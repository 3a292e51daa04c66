-- The feature matrix in long form.
WITH everyone AS (
    SELECT id, lower(code) || '_' || mark AS feature, value
    FROM (SELECT id, code, COLUMNS(* EXCLUDE (id, code))::DOUBLE FROM engineer_course_features)
        UNPIVOT (value FOR mark IN (grade, points, termwork, examwork, result, registered))
    UNION ALL
    SELECT id, 'gpa', gpa FROM impute_gpa_median
)
SELECT id, program AS label, feature, value FROM everyone JOIN sheet_labels USING (id)
