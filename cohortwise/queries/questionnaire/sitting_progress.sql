-- How many of its version's questions every sitting has answered.
SELECT student_id, rubric_version, wave, count(listed)::INT AS answered,
    answered = (SELECT count(*) FROM rubric_questions AS q WHERE q.rubric_version = given.rubric_version) AS complete
FROM final_answers AS given
LEFT JOIN (SELECT *, true AS listed FROM rubric_answers) USING (rubric_version, question_id, answer_id)
GROUP BY student_id, rubric_version, wave
