WITH listed AS (
    SELECT rubric_version, question.id AS question_id,
        row_number() OVER (PARTITION BY rubric_version ORDER BY min(place))::INT AS position
    FROM (SELECT rubric_version, generate_subscripts(questions, 1) AS place, unnest(questions) AS question FROM rubrics)
    WHERE question.id IS NOT NULL
    GROUP BY rubric_version, question.id
), timed AS (
    SELECT *, row_number() OVER in_order AS number,
        date_diff('microsecond', lag(answered_at) OVER in_order, answered_at) / 1e6 AS seconds
    FROM (SELECT DISTINCT ON (event_id) * FROM questionnaire_answers) JOIN listed USING (rubric_version, question_id)
    WINDOW in_order AS (PARTITION BY student_id, rubric_version, wave ORDER BY answered_at, event_id)
), steps AS (
    SELECT rubric_version, question_id, first(seconds ORDER BY number) AS seconds,
        last(answer_id ORDER BY number) AS answer_id, count(DISTINCT answer_id) > 1 AS changed
    FROM timed
    GROUP BY student_id, rubric_version, wave, question_id
), by_question AS (
    SELECT rubric_version, question_id, count(known) AS answered, count(*) FILTER (changed) AS changed,
        median(seconds) AS median_seconds
    FROM steps LEFT JOIN (SELECT *, true AS known FROM rubric_answers) USING (rubric_version, question_id, answer_id)
    GROUP BY ALL
), ends AS (
    SELECT rubric_version, max(position) AS furthest, complete
    FROM timed JOIN sitting_progress USING (student_id, rubric_version, wave)
    GROUP BY student_id, rubric_version, wave, complete
)
SELECT rubric_version, question_id, position,
    count(*) FILTER (furthest >= position) AS reached,
    count(*) FILTER (furthest = position AND NOT complete) AS stopped,
    coalesce(answered, 0) AS answered, coalesce(changed, 0) AS changed, median_seconds
FROM listed LEFT JOIN by_question USING (rubric_version, question_id) LEFT JOIN ends USING (rubric_version)
GROUP BY ALL
