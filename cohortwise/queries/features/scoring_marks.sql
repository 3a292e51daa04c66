-- The six scoring features of every last attempt, in long form.
SELECT student_id, code,
    unnest(['grade', 'points', 'termWork', 'examWork', 'result', 'registered']) AS suffix,
    unnest([
        coalesce(ordinal, 0), coalesce(points, default_points, 0), coalesce(termwork, 0), coalesce(examwork, 0),
        coalesce(result, coalesce(termwork, 0) + coalesce(examwork, 0)), 1
    ]) AS value
FROM latest_attempt
LEFT JOIN grade_scale ON letter = trim(grade, :white_space)
