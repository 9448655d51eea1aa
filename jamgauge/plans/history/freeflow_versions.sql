WITH usable AS (
    SELECT * FROM readings
    WHERE location <> '' AND event_ts IS NOT NULL AND isfinite(freeflow_speed)
        AND freeflow_speed > 0
    QUALIFY row_number() OVER (PARTITION BY location, event_ts ORDER BY reading_id DESC) = 1
), marked AS (
    SELECT *, freeflow_speed IS DISTINCT FROM lag(freeflow_speed) OVER in_time AS changes
    FROM usable WINDOW in_time AS (PARTITION BY location ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY location ORDER BY event_ts) AS version
    FROM marked
)
SELECT location, version, freeflow_speed, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY location ORDER BY version) AS valid_to,
    count(*) AS n_readings
FROM numbered
GROUP BY location, version, freeflow_speed
