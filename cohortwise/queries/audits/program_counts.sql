SELECT program, count(*) AS students,
    lower(program) IN (SELECT name FROM program_names) AS catalog_match,
    lower(regexp_replace(program, '[' || :white_space || ']+', ' ', 'g'))
        IN (SELECT name FROM program_names) AS training_match
FROM (SELECT trim(program, :white_space) AS program FROM transcripts WHERE transcripts.program <> '')
GROUP BY program
