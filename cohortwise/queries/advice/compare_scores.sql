SELECT student_id, model_name, department,
    unnest(['1. Academic Model', '2. Questionnaire', '3. Combined Final']) AS score_type,
    unnest([model_score, questionnaire_score, combined]) AS probability,
    position
FROM compare_scores_wide
