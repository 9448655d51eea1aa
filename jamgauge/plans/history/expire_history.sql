WITH suppliers AS (
    SELECT unnest([
        arg_max(reading_id, age_order),
        arg_max(reading_id, age_order) FILTER (congestion_level IS NOT NULL),
        arg_max(reading_id, age_order) FILTER (current_speed IS NOT NULL),
        arg_max(reading_id, age_order) FILTER (freeflow_speed IS NOT NULL),
        arg_max(reading_id, age_order) FILTER (ratio IS NOT NULL),
        arg_max(reading_id, age_order) FILTER (confidence IS NOT NULL)
    ])
    FROM {{displayable_readings}}
    GROUP BY location
)
SELECT * FROM (
    SELECT reading_id, location, event_ts,
        CASE
            WHEN event_ts >= (SELECT max(event_ts) FROM readings) - INTERVAL 48 HOUR THEN 'recent'
            WHEN reading_id IN (SELECT * FROM suppliers) THEN 'snapshot'
        END AS reason
    FROM readings
)
WHERE reason IS NOT NULL
