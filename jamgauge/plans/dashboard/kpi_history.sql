WITH states AS (
    SELECT location,
        time_bucket(INTERVAL 10 SECOND, event_ts + INTERVAL 9999999 MICROSECOND) AS since,
        last_value(vehicles) OVER so_far AS vehicles,
        last_value(congestion_level IGNORE NULLS) OVER so_far AS level,
        last_value(CASE WHEN isfinite(current_speed) THEN current_speed END IGNORE NULLS)
            OVER so_far
            AS speed,
        coalesce(lead(event_ts) OVER so_far, 'infinity') AS replaced_at
    FROM {{displayable_readings}}
    WHERE event_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY location ORDER BY age_order)
)
SELECT tick, count(*) AS n_locations,
    count(*) FILTER (level = 'HIGH') AS n_high,
    count(*) FILTER (level = 'MEDIUM') AS n_medium,
    count(*) FILTER (level = 'LOW') AS n_low,
    avg(vehicles) AS avg_vehicles,
    avg(speed) AS avg_speed_kmh
FROM (SELECT DISTINCT since AS tick FROM states)
JOIN states ON since <= tick AND tick < replaced_at
GROUP BY tick
