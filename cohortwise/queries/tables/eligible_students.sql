-- The transcripts of the five programs.
SELECT id, gpa, min_gpa, trim(program, :white_space) AS program, len(courses) AS entries
FROM transcripts
WHERE trim(transcripts.program, :white_space) IN (SELECT program FROM program_counts WHERE training_match)
