SELECT * FROM write_listings_database
UNION ALL
SELECT * FROM online_courses WHERE id NOT IN (SELECT id FROM winning_listings)
