-- Works out alpha for every subset of each subscale, as a bit mask, and then walks down the subsets.
WITH RECURSIVE items AS (
    SELECT *, 1 << (dense_rank() OVER (PARTITION BY department ORDER BY number) - 1) AS flag FROM subscale_items
), subsets AS (
    SELECT rubric_version, department, unnest(range(1, 1 << item_count)) AS mask FROM cronbach_alpha
), members AS (
    SELECT *, round(sum(value) OVER (PARTITION BY rubric_version, department, mask, student_id), 9) AS subtotal
    FROM items JOIN subsets USING (rubric_version, department)
    WHERE mask & flag > 0
), alphas AS (
    SELECT rubric_version, department, mask, count(*)::INT AS item_count,
        item_count / nullif(item_count - 1, 0) * (1 - sum(own) / nullif(max(overall), 0)) AS alpha
    FROM (
        SELECT rubric_version, department, mask, var_samp(value) AS own, var_samp(subtotal) AS overall
        FROM members
        GROUP BY rubric_version, department, mask, flag
    )
    GROUP BY rubric_version, department, mask
), moves AS (
    SELECT rubric_version, department, here.mask AS origin, there.mask, question_id, there.item_count, there.alpha
    FROM alphas AS here
    JOIN (SELECT DISTINCT department, flag, question_id FROM items) USING (department)
    JOIN alphas AS there USING (rubric_version, department)
    WHERE here.mask & flag > 0 AND there.mask = here.mask - flag
        AND here.item_count > 2 AND round(here.alpha, 9) < 0.65 AND round(there.alpha, 9) > round(here.alpha, 9)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rubric_version, department, origin ORDER BY round(there.alpha, 9) DESC, flag
    )
), steps AS (
    SELECT rubric_version, department, 0 AS step, NULL::VARCHAR AS removed, item_count, alpha,
        ((1 << item_count) - 1)::BIGINT AS mask
    FROM cronbach_alpha
    UNION ALL
    SELECT rubric_version, department, step + 1, question_id, moves.item_count, moves.alpha, moves.mask
    FROM steps JOIN moves USING (rubric_version, department)
    WHERE origin = steps.mask
)
SELECT * EXCLUDE (mask), step = max(step) OVER (PARTITION BY rubric_version, department) AS is_final FROM steps
