-- The readings that the dashboard uses, NaN as null, with their place in the order, oldest first.
SELECT * REPLACE (
        nullif(current_speed, 'NaN'::DOUBLE) AS current_speed,
        nullif(freeflow_speed, 'NaN'::DOUBLE) AS freeflow_speed,
        nullif(ratio, 'NaN'::DOUBLE) AS ratio,
        nullif(confidence, 'NaN'::DOUBLE) AS confidence
    ),
    row_number() OVER (ORDER BY event_ts NULLS FIRST, reading_id) AS age_order
FROM readings
WHERE location <> '' AND vehicles IS NOT NULL
