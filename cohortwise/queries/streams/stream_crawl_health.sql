SELECT date_trunc('hour', fetched_at) AS window_start, outcome, count(*) AS responses,
    sum(len(parsed.records))::BIGINT AS records, responses / sum(responses) OVER (PARTITION BY window_start) AS share
FROM parsed_responses AS parsed
GROUP BY window_start, outcome
