SELECT *
FROM course_catalog
WHERE lower(trim(level, :white_space)) IN ('first level', 'second level')
    AND lower(trim(type, :white_space)) IS DISTINCT FROM 'specialization mandatory'
