SELECT location, date_trunc('hour', event_ts) AS hour_start, count(*) AS n_readings,
    count(*) FILTER (congestion_level = 'HIGH') AS n_high,
    count(*) FILTER (congestion_level = 'MEDIUM') AS n_medium,
    count(*) FILTER (congestion_level = 'LOW') AS n_low,
    avg(current_speed) FILTER (isfinite(current_speed)) AS avg_speed,
    min(current_speed) FILTER (isfinite(current_speed)) AS min_speed,
    avg(ratio) FILTER (isfinite(ratio)) AS avg_ratio,
    avg(vehicles) AS avg_vehicles,
    sum(current_speed * confidence) FILTER (weighs) / sum(confidence) FILTER (weighs)
        AS weighted_speed
FROM (
    SELECT *, isfinite(current_speed) AND isfinite(confidence) AND confidence > 0 AS weighs
    FROM readings
)
WHERE location <> '' AND event_ts IS NOT NULL
GROUP BY location, hour_start
