-- The department code of every label that occurs anywhere.
WITH newest AS (
    SELECT * FROM rubrics ORDER BY rubric_version DESC LIMIT 1
), spellings (label) AS (
    SELECT label FROM model_scores
    UNION SELECT declared_program FROM declarations
    UNION SELECT advisor_pick FROM declarations
), cleaned AS (
    SELECT label, upper(trim(label, :white_space)) AS bare FROM spellings WHERE bare <> ''
)
SELECT label,
    coalesce(
        (SELECT code FROM program_names WHERE upper(name) = bare),
        CASE WHEN bare = 'OPERATIONS RESEARCH & DECISION SUPPORT' THEN 'DS' END,
        CASE WHEN list_contains(list_transform(departments, lambda code: upper(code)), bare) THEN bare END,
        list_filter(department_codes, lambda entry: upper(entry.name) = bare AND entry.code IS NOT NULL)[1].code,
        bare
    ) AS code
FROM cleaned
LEFT JOIN newest ON true
