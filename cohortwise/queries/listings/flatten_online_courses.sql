WITH entries AS (
    SELECT DISTINCT entry_id, code, name, json_extract(CASE WHEN json_valid(results) THEN results END, '$[*]') AS items
    FROM listing_feed
), fields AS (
    SELECT entry_id, code, name, position, field, json_type(item, '$.' || field) AS kind,
        json_extract_string(item, '$.' || field) AS text, trim(text, :white_space) AS bare,
        kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
    FROM (SELECT *, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item FROM entries),
        unnest(['id', 'source', 'title', 'url', 'description', 'rating', 'reviews', 'price', 'score']) AS f (field)
    WHERE json_type(item) = 'OBJECT'
), typed AS (
    SELECT *, CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN text ELSE '' END AS as_text,
        CASE
            WHEN (is_number OR regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                AND isfinite(TRY_CAST(bare AS DOUBLE))
            THEN TRY_CAST(bare AS DOUBLE)
        END AS as_number,
        CASE WHEN is_number OR regexp_full_match(bare, '[+-]?[0-9]+') THEN trunc(TRY_CAST(bare AS DOUBLE)) END
            AS as_count
    FROM fields
)
SELECT entry_id, position,
    left(max(as_text) FILTER (field = 'id'), 500) AS id,
    left(coalesce(code, ''), 30) AS course_code,
    left(coalesce(name, ''), 300) AS course_name,
    left(max(as_text) FILTER (field = 'source'), 50) AS source,
    left(max(as_text) FILTER (field = 'title'), 300) AS title,
    left(max(as_text) FILTER (field = 'url'), 1024) AS url,
    left(max(as_text) FILTER (field = 'description'), 2000) AS description,
    max(as_number) FILTER (field = 'rating') AS rating,
    TRY_CAST(max(as_count) FILTER (field = 'reviews') AS INT) AS reviews,
    max(as_number) FILTER (field = 'price') AS price,
    max(as_number) FILTER (field = 'score') AS score,
    id = '' OR (reviews IS NULL AND count(as_count) FILTER (field = 'reviews') > 0) AS rejected
FROM typed
GROUP BY entry_id, position, code, name
