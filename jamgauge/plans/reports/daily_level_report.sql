SELECT ['location_day', 'location', 'day', 'all'][1 + grouping(location, day)] AS scope,
    location, day, count(*) AS n_readings,
    count(*) FILTER (congestion_level = 'HIGH') AS n_high,
    count(*) FILTER (congestion_level = 'MEDIUM') AS n_medium,
    count(*) FILTER (congestion_level = 'LOW') AS n_low,
    count(DISTINCT location) FILTER (congestion_level = 'HIGH') AS n_congested_locations,
    avg(current_speed) FILTER (isfinite(current_speed)) AS avg_speed
FROM (SELECT *, event_ts::DATE AS day FROM {{graded_readings}})
GROUP BY CUBE (location, day)
HAVING n_readings > 0
