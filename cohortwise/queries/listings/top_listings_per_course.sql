WITH ranked AS (
    SELECT course_code AS code, id, title, score, rating, count(*) OVER course AS listings,
        row_number() OVER (course ORDER BY score DESC NULLS LAST, rating DESC NULLS LAST, reviews DESC NULLS LAST, id)
            AS rank
    FROM load_online_courses
    WINDOW course AS (PARTITION BY course_code)
    QUALIFY rank <= 3
)
SELECT code, coalesce(rank, 0)::INT AS rank, name, id, title, score, rating, coalesce(listings, 0) AS listings
FROM course_catalog
LEFT JOIN ranked USING (code)
