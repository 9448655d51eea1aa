SELECT location, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
    count(*) AS n_readings, current_speed
FROM (
    SELECT *,
        count(*) FILTER (current_speed <> previous_speed)
            OVER (PARTITION BY location ORDER BY event_ts)
            AS run
    FROM {{speed_steps}}
)
GROUP BY location, run, current_speed
HAVING n_readings >= 8 AND end_ts >= start_ts + INTERVAL 3 HOUR
