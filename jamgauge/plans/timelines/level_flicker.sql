SELECT location, count(*) AS n_changes,
    count(*) FILTER (next_level = previous_level AND next_ts <= event_ts + INTERVAL 1 HOUR)
        AS n_taken_back,
    n_taken_back / n_changes AS flicker_share
FROM (
    SELECT *, lead(congestion_level) OVER (PARTITION BY location ORDER BY event_ts) AS next_level
    FROM {{level_steps}}
)
WHERE congestion_level <> previous_level AND event_ts <= previous_ts + INTERVAL 1 HOUR
GROUP BY location
