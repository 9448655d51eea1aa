-- The classified messages with NaN as null.
SELECT * REPLACE (
    nullif(current_speed, 'NaN'::DOUBLE) AS current_speed,
    nullif(freeflow_speed, 'NaN'::DOUBLE) AS freeflow_speed,
    nullif(ratio, 'NaN'::DOUBLE) AS ratio,
    nullif(confidence, 'NaN'::DOUBLE) AS confidence
)
FROM {{classified_readings}}
