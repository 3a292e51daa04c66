WITH seen AS (
    SELECT row_number() OVER (ORDER BY source_id, response_id, seq) AS place,
        record ->> '$.course.code' AS code,
        record ->> '$.course.name' AS name,
        record ->> '$.course.arabicName' AS arabicname,
        TRY_CAST(record ->> '$.course.numOfHours' AS INT) AS credithours,
        record ->> '$.course.type.name' AS type,
        record ->> '$.course.level.name' AS level,
        record ->> '$.course.term.name' AS term,
        record ->> '$.course.courseDescription.courseDescription' AS coursedescription
    FROM response_records
), firsts AS (
    SELECT * EXCLUDE (place) REPLACE (arg_min(term, place) OVER (PARTITION BY code) AS term)
    FROM seen
    WHERE code <> ''
    QUALIFY place = min(place) OVER (PARTITION BY code)
)
SELECT *, row_number() OVER (ORDER BY code)::INT AS position FROM firsts
