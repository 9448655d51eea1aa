SELECT count(*) AS n_locations,
    count(*) FILTER (congestion_level = 'HIGH') AS n_high,
    count(*) FILTER (congestion_level = 'MEDIUM') AS n_medium,
    count(*) FILTER (congestion_level = 'LOW') AS n_low,
    printf('%.1f', avg(current_speed))::DOUBLE AS avg_speed_kmh
FROM {{latest_per_location}}
HAVING count(*) > 0
