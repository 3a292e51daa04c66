-- Every registered feature, with the course and suffix that it names, if any.
SELECT *, regexp_extract(feature, '_(grade|points|termWork|examWork|result|registered)$', 1) AS suffix,
    trim(left(feature, -length(suffix) - 1), :white_space) AS code
FROM (
    SELECT model_name, generate_subscripts(features, 1)::INT AS position, unnest(features) AS feature
    FROM model_registry
)
