SELECT location, window_start, count(*) AS n_readings,
    count(*) FILTER (congestion_level = 'HIGH') AS n_high,
    count(*) FILTER (congestion_level = 'MEDIUM') AS n_medium,
    count(*) FILTER (congestion_level = 'LOW') AS n_low,
    avg(vehicles) AS avg_vehicles,
    avg(current_speed) FILTER (isfinite(current_speed)) AS avg_speed
FROM {{on_time_readings}}
GROUP BY location, window_start
