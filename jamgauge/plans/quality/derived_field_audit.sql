SELECT reading_id, location, vehicles, trunc(50 + (1 - raw_ratio) * 450)::INT AS expected_vehicles,
    ratio, printf('%.3f', raw_ratio)::DOUBLE AS expected_ratio,
    CASE
        WHEN vehicles = expected_vehicles AND ratio = expected_ratio THEN NULL
        WHEN vehicles = expected_vehicles THEN 'ratio'
        WHEN ratio = expected_ratio THEN 'vehicles'
        ELSE 'both'
    END AS fault
FROM (
    SELECT *,
        CASE WHEN freeflow_speed > 0
            THEN greatest(0, least(1, current_speed / freeflow_speed)) ELSE 1 END
            AS raw_ratio
    FROM readings
    WHERE isfinite(current_speed) AND isfinite(freeflow_speed)
)
WHERE fault IS NOT NULL
