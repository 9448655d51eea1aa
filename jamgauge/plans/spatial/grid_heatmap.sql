SELECT floor(lat * 50)::BIGINT AS cell_y, floor(lon * 50)::BIGINT AS cell_x, hour_start,
    sum(n)::BIGINT AS n_readings, count(*) AS n_locations, avg(share) AS high_share,
    first(location ORDER BY share DESC, location) FILTER (share > 0) AS worst_location
FROM (
    SELECT location, date_trunc('hour', event_ts) AS hour_start, count(*) AS n,
        count(*) FILTER (congestion_level = 'HIGH') / n AS share
    FROM readings
    WHERE event_ts IS NOT NULL AND congestion_level IN ('HIGH', 'MEDIUM', 'LOW')
    GROUP BY location, hour_start
)
JOIN locations USING (location)
GROUP BY cell_y, cell_x, hour_start
