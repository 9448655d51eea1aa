SELECT timestamp, count(*) AS n_polls, count(DISTINCT location) AS n_locations,
    count(*) FILTER (outcome = 'ok') AS n_usable,
    count(*) FILTER (outcome = 'no_response') AS n_timeouts,
    count(*) FILTER (outcome = 'http_error') AS n_http_errors,
    count(*) FILTER (outcome IN ('bad_body', 'no_speeds')) AS n_bad_bodies,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS duration_seconds
FROM (SELECT DISTINCT * FROM {{parsed_responses}})
GROUP BY timestamp
