SELECT response_id, seq, source_id,
    trim(record ->> '$.course.code', :white_space) AS code,
    trim(record ->> '$.course.name', :white_space) AS name,
    TRY_CAST(record ->> '$.course.numOfHours' AS INT) AS credit_hours,
    trim(record ->> '$.course.level.name', :white_space) AS level,
    trim(record ->> '$.course.term.name', :white_space) AS term,
    trim(record ->> '$.course.type.name', :white_space) AS type,
    trim(record ->> '$.grade', :white_space) AS grade,
    TRY_CAST(record ->> '$.points' AS DOUBLE) AS points,
    TRY_CAST(record ->> '$.termWork' AS DOUBLE) AS termwork,
    TRY_CAST(record ->> '$.examWork' AS DOUBLE) AS examwork,
    TRY_CAST(record ->> '$.result' AS DOUBLE) AS result,
    trim(record ->> '$.level.name', :white_space) AS register_level,
    trim(record ->> '$.term.name', :white_space) AS register_term
FROM response_records
