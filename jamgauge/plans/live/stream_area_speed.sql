SELECT floor(lat * 50)::BIGINT AS cell_y, floor(lon * 50)::BIGINT AS cell_x,
    opens AS window_start, count(*) AS n_readings,
    count(*) FILTER (congestion_level = 'HIGH') AS n_high,
    avg(current_speed) AS avg_speed, min(current_speed) AS min_speed
FROM (
    SELECT *, window_start - INTERVAL 5 MINUTE * unnest(range(3)) AS opens
    FROM {{on_time_readings}} JOIN locations USING (location)
    WHERE isfinite(current_speed)
)
GROUP BY cell_y, cell_x, opens
