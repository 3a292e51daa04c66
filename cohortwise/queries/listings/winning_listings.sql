-- The last accepted row of every id.
SELECT * EXCLUDE (rejected)
FROM flatten_online_courses
WHERE NOT rejected
QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, position DESC) = 1
