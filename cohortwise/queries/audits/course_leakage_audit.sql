WITH students AS (
    SELECT id, lower(regexp_replace(program, '[' || :white_space || ']+', ' ', 'g')) AS top_program
    FROM eligible_students
), shares AS (
    SELECT code, top_program, early, count(*) AS own, sum(own) OVER (PARTITION BY code)::BIGINT AS takers
    FROM last_entries JOIN students USING (id)
    GROUP BY code, top_program, early
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY own DESC, top_program) = 1
)
SELECT code, takers, top_program, own / takers AS top_share,
    top_share / (SELECT avg((students.top_program = shares.top_program)::INT) FROM students) AS lift,
    early AS pre_specialization
FROM shares
