WITH totals AS (
    SELECT student_id, given.rubric_version, wave, other.rubric_version AS scored_as, other.department,
        round(coalesce(sum(points), 0), 9) AS total
    FROM final_answers AS given
    CROSS JOIN rubric_departments AS other
    LEFT JOIN load_rubric AS scores
        ON scores.rubric_version = other.rubric_version AND scores.department = other.department
        AND scores.question_id = given.question_id AND scores.answer_id = given.answer_id
    GROUP BY ALL
), tops AS (
    SELECT student_id, rubric_version, wave, scored_as, first(department ORDER BY total DESC, department) AS new_top
    FROM totals
    GROUP BY ALL
)
SELECT rubric_version, tops.scored_as, own.new_top AS old_top, tops.new_top, count(*) AS sittings
FROM tops
JOIN tops AS own USING (student_id, rubric_version, wave)
WHERE own.scored_as = rubric_version
GROUP BY ALL
