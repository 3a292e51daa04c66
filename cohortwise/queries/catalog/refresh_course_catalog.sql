WITH compared AS (
    SELECT fresh.* EXCLUDE (position), kept.code IS NULL AS is_new,
        (fresh.name IS DISTINCT FROM kept.name)::INT
            + (fresh.arabicname IS DISTINCT FROM kept.arabicname)::INT
            + (fresh.credithours IS DISTINCT FROM kept.credithours)::INT
            + (fresh.type IS DISTINCT FROM kept.type)::INT
            + (fresh.level IS DISTINCT FROM kept.level)::INT
            + (fresh.term IS DISTINCT FROM kept.term)::INT
            + (fresh.coursedescription IS DISTINCT FROM kept.coursedescription)::INT AS differences
    FROM build_course_catalog AS fresh
    LEFT JOIN course_catalog AS kept ON kept.code = fresh.code
)
SELECT * EXCLUDE (is_new, differences),
    CASE WHEN is_new THEN 'inserted' WHEN differences > 0 THEN 'updated' ELSE 'unchanged' END AS action,
    CASE WHEN is_new THEN 0 ELSE differences END AS changed_fields
FROM compared
UNION ALL
SELECT *, 'unseen', 0 FROM course_catalog WHERE code NOT IN (SELECT code FROM compared)
