WITH jammed AS (
    SELECT window_start, location, min(event_ts) AS first_ts
    FROM {{on_time_readings}}
    WHERE congestion_level = 'HIGH'
    GROUP BY window_start, location
)
SELECT a.window_start, location_a, location_b, a.first_ts AS first_a, b.first_ts AS first_b
FROM {{neighbour_pairs}}
JOIN jammed AS a ON a.location = location_a
JOIN jammed AS b ON b.location = location_b AND b.window_start = a.window_start
