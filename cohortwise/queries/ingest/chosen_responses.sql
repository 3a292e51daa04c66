-- Each student's best response, with their running number and profile.
SELECT dense_rank() OVER (ORDER BY source_id) AS id, source_id, response_id, outcome, accepted,
    len(records)::INT AS record_count,
    trim(student ->> '$.program.name', :white_space) AS program,
    TRY_CAST(student ->> '$.program.minGpa' AS DOUBLE) AS min_gpa,
    TRY_CAST(student ->> '$.gpa' AS DOUBLE) AS gpa,
    TRY_CAST(student ->> '$.total' AS DOUBLE) AS total,
    TRY_CAST(student ->> '$.grade4TotalCourses' AS DOUBLE) AS max_total,
    TRY_CAST(student ->> '$.percentage' AS DOUBLE) AS percentage,
    count(*) OVER (PARTITION BY source_id) AS fetches,
    count(*) FILTER (NOT accepted) OVER (PARTITION BY source_id) AS failures
FROM parsed_responses
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY accepted DESC, fetched_at DESC, response_id DESC) = 1
