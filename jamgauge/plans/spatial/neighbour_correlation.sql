WITH hourly AS (
    SELECT location, date_trunc('hour', event_ts) AS hour_start, avg(ratio) AS ratio
    FROM readings
    WHERE location <> '' AND event_ts IS NOT NULL AND isfinite(ratio)
    GROUP BY location, hour_start
)
SELECT location_a, location_b, count(*) AS n_hours,
    CASE WHEN least(stddev_pop(a.ratio), stddev_pop(b.ratio)) >= 1e-9
        THEN corr(a.ratio, b.ratio) END
        AS correlation
FROM {{neighbour_pairs}}
JOIN hourly AS a ON a.location = location_a
JOIN hourly AS b ON b.location = location_b AND b.hour_start = a.hour_start
GROUP BY location_a, location_b
HAVING n_hours >= 24
