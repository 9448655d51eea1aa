SELECT window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY avg_vehicles DESC, n_readings DESC, location
    )::INT AS rank,
    location, n_readings, avg_vehicles
FROM (
    SELECT window_start, location, count(*) AS n_readings,
        sum(vehicles)::DOUBLE / count(*) AS avg_vehicles
    FROM {{on_time_readings}}
    GROUP BY window_start, location
)
QUALIFY rank <= 10
