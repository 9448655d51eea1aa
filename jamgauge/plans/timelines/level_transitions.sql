SELECT location, previous_level AS from_level, congestion_level AS to_level,
    count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY location, previous_level) AS probability
FROM {{level_steps}}
WHERE event_ts <= previous_ts + INTERVAL 60 MINUTE
GROUP BY location, previous_level, congestion_level
