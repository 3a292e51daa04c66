SELECT pre_specialization, exclude_hu, code,
    row_number() OVER (PARTITION BY pre_specialization, exclude_hu ORDER BY code)::INT AS position,
    count(*) AS students
FROM last_entries, unnest([false, true]) AS a (pre_specialization), unnest([false, true]) AS b (exclude_hu)
WHERE (early OR NOT pre_specialization) AND NOT (humanities AND exclude_hu)
GROUP BY pre_specialization, exclude_hu, code
