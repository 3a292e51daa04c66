WITH histories AS (
    SELECT code, count(*) AS tries,
        list(grade IS NULL AND coalesce(points, termwork, examwork, result) IS NULL ORDER BY registration_id) AS blanks,
        list(result ORDER BY registration_id) AS results
    FROM coded_attempts
    GROUP BY student_id, code
)
SELECT code, count(*) AS students, sum(tries)::BIGINT AS attempts, count(*) FILTER (tries > 1) AS retakers,
    count(*) FILTER (blanks[-1]) AS blank_last,
    count(*) FILTER (blanks[-1] AND list_contains(blanks, false)) AS erased,
    avg(results[-1] - results[1]) FILTER (tries > 1) AS mean_gain
FROM histories
GROUP BY code
