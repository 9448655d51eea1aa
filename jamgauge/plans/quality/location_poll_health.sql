SELECT location, count(*) AS n_polls,
    count(*) FILTER (outcome = 'ok') AS n_usable,
    count(*) FILTER (outcome = 'no_response') AS n_timeouts,
    count(*) FILTER (outcome = 'http_error') AS n_http_errors,
    count(*) FILTER (outcome IN ('bad_body', 'no_speeds')) AS n_bad_bodies,
    max(fetched_at) FILTER (outcome = 'ok') AS last_usable_at,
    (epoch_us(max(fetched_at)) - epoch_us(coalesce(last_usable_at, min(fetched_at)))) / 1e6
        AS failing_seconds
FROM (SELECT DISTINCT * FROM {{parsed_responses}})
GROUP BY location
