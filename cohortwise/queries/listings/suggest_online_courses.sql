SELECT student_id, code, coalesce(best.rank, 0)::INT AS rank, trim(grade, :white_space) AS grade, attempts,
    best.id AS listing_id, listing.title, listing.url
FROM latest_attempt
LEFT JOIN top_listings_per_course AS best USING (code)
LEFT JOIN load_online_courses AS listing ON listing.id = best.id
WHERE trim(latest_attempt.grade, :white_space) IN ('F', 'Abs', 'Con')
