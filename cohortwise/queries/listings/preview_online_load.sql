SELECT *, count(*) OVER () AS parsed_rows, (SELECT count(DISTINCT entry_id) FROM listing_feed) AS entries
FROM flatten_online_courses
ORDER BY entry_id, position
LIMIT 3
