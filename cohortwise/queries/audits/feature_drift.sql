WITH scoring AS (
    SELECT feature,
        coalesce(CASE WHEN feature = 'gpa' THEN student.gpa ELSE marks.value END, 0) AS value
    FROM variance_filter
    CROSS JOIN first_registrations AS students
    LEFT JOIN scoring_marks AS marks
        ON marks.student_id = students.student_id
        AND marks.code = upper(regexp_extract(feature, '(.*)_', 1))
        AND lower(marks.suffix) = regexp_extract(feature, '_([a-z]+)$', 1)
)
SELECT feature, mean AS train_mean, sqrt(variance) AS train_sd, avg(value) AS score_mean, stddev_pop(value) AS score_sd,
    CASE WHEN variance > 0 THEN (score_mean - train_mean) / train_sd END AS shift
FROM variance_filter
LEFT JOIN scoring USING (feature)
GROUP BY feature, mean, variance
