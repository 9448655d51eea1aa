SELECT location, count(lat) > 0 AS mapped, count(reading_id) AS n_readings,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    CASE
        WHEN n_readings = 0 THEN 'never'
        WHEN last_ts >= (SELECT max(event_ts) FROM readings) - INTERVAL 60 MINUTE THEN 'live'
        ELSE 'stale'
    END AS status
FROM (SELECT * FROM readings WHERE location <> '') FULL JOIN locations USING (location)
GROUP BY location
