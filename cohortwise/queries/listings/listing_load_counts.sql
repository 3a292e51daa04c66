WITH fates AS (
    SELECT source,
        CASE
            WHEN rejected THEN 'rejected'
            WHEN won IS NULL THEN 'superseded'
            WHEN id IN (SELECT id FROM online_courses) THEN 'updated'
            ELSE 'inserted'
        END AS fate
    FROM flatten_online_courses
    LEFT JOIN (SELECT entry_id, position, true AS won FROM winning_listings) USING (entry_id, position)
)
SELECT source, count(*) AS parsed, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'updated') AS updated,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM fates
GROUP BY source
