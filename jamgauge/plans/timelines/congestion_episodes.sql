SELECT location, min(event_ts) AS start_ts, max(event_ts) AS last_ts,
    arg_max_null(CASE WHEN next_ts <= event_ts + INTERVAL 60 MINUTE THEN next_ts END, event_ts)
        AS cleared_at,
    count(*) AS n_readings,
    min(current_speed) FILTER (isfinite(current_speed)) AS min_speed,
    max(vehicles) AS peak_vehicles
FROM (
    SELECT *,
        count(*) FILTER (previous_level <> 'HIGH' OR event_ts > previous_ts + INTERVAL 60 MINUTE)
            OVER (PARTITION BY location ORDER BY event_ts) AS episode
    FROM {{level_steps}}
    WHERE congestion_level = 'HIGH'
)
GROUP BY location, episode
