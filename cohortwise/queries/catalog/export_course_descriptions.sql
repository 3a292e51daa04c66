SELECT code, name, arabicname, type, coursedescription,
    row_number() OVER (ORDER BY code)::INT AS position, 0 AS program_count
FROM course_catalog
WHERE upper(left(code, 2)) IN ('AI', 'CS', 'DS', 'HU', 'IS', 'IT', 'MA', 'ST', 'TR')
