-- Each sitting's last answer to every question it has an event for.
SELECT student_id, rubric_version, wave, question_id, answer_id
FROM questionnaire_answers
WHERE rubric_version IN (SELECT rubric_version FROM rubrics)
QUALIFY 1 = row_number() OVER (
    PARTITION BY student_id, rubric_version, wave, question_id ORDER BY answered_at DESC, event_id DESC
)
