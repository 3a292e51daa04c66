SELECT winners.* EXCLUDE (entry_id, position), scraped_at AS last_updated, entry_id
FROM winning_listings AS winners
JOIN (SELECT DISTINCT entry_id, scraped_at FROM listing_feed) USING (entry_id)
UNION ALL
SELECT *, NULL FROM online_courses WHERE id NOT IN (SELECT id FROM winning_listings)
