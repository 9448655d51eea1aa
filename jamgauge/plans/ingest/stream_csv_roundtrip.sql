SELECT CASE WHEN location NOT IN {{missing_tokens}} THEN location END AS location,
    vehicles::DOUBLE AS vehicles,
    congestion_level,
    nullif(current_speed, 'NaN'::DOUBLE) AS current_speed,
    nullif(freeflow_speed, 'NaN'::DOUBLE) AS freeflow_speed,
    nullif(ratio, 'NaN'::DOUBLE) AS ratio,
    nullif(confidence, 'NaN'::DOUBLE) AS confidence,
    CASE WHEN timestamp NOT IN {{missing_tokens}} THEN timestamp END AS timestamp
FROM {{classified_readings}}
