WITH jams AS (
    SELECT *, event_ts > lag(event_ts) OVER in_time + INTERVAL 300 SECOND AS breaks
    FROM {{on_time_readings}}
    WHERE congestion_level = 'HIGH'
    WINDOW in_time AS (PARTITION BY location ORDER BY event_ts)
)
SELECT location, min(event_ts) AS start_ts, max(event_ts) AS last_ts, count(*) AS n_readings,
    min(current_speed) FILTER (isfinite(current_speed)) AS min_speed, max(vehicles) AS peak_vehicles
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY location ORDER BY event_ts) AS spell
    FROM jams
)
GROUP BY location, spell
