-- The declared departments of every version.
SELECT DISTINCT *
FROM (SELECT rubric_version, unnest(departments) AS department FROM rubrics)
WHERE department IS NOT NULL
