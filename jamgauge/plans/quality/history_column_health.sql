WITH checks (event_ts, column_name, missing, sound) AS (
    SELECT event_ts, 'location', coalesce(location = '', true), location = trim(location, ' ')
    FROM readings
    UNION ALL
    SELECT event_ts, 'vehicles', vehicles IS NULL, vehicles BETWEEN 50 AND 500 FROM readings
    UNION ALL
    SELECT event_ts, 'congestion_level', congestion_level IS NULL,
        congestion_level IN ('HIGH', 'MEDIUM', 'LOW')
    FROM readings
    UNION ALL
    SELECT event_ts, name, coalesce(isnan(number), true),
        CASE name
            WHEN 'current_speed' THEN number BETWEEN 0 AND 200
            WHEN 'freeflow_speed' THEN number > 0 AND number <= 200
            ELSE number BETWEEN 0 AND 1
        END
    FROM readings
    UNPIVOT INCLUDE NULLS (number FOR name IN (current_speed, freeflow_speed, ratio, confidence))
)
SELECT event_ts::DATE AS day, column_name, count(*) AS n_readings,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing AND NOT sound) AS n_invalid,
    count(*) FILTER (missing OR NOT sound) / count(*) AS faulty_share
FROM checks
GROUP BY ALL
