WITH offered AS (
    SELECT * EXCLUDE (last_updated), NULL::DATE AS valid_from FROM online_courses
    UNION ALL BY NAME
    SELECT * EXCLUDE (entry_id, position, rejected)
    FROM flatten_online_courses
    JOIN (SELECT DISTINCT entry_id, scraped_at::DATE AS valid_from FROM listing_feed) USING (entry_id)
    WHERE NOT rejected
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY entry_id DESC, position DESC) = 1
), changes AS (
    SELECT *, (course_code, course_name, source, title, url, description, rating, reviews, price, score) AS content
    FROM offered
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, (row_number() OVER in_order)::INT AS version,
    CASE WHEN valid_from IS NULL THEN 'initial' WHEN version = 1 THEN 'inserted' ELSE 'updated' END AS action,
    valid_from, lead(valid_from) OVER in_order AS valid_to,
    course_code, course_name, source, title, url, description, rating, reviews, price, score
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
