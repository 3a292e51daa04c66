SELECT student_id, model_name, department, model_score, questionnaire_score, combined, rank AS position
FROM blend_scores
WHERE mode = 'combined'
