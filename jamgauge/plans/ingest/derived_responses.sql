-- Every usable response with the figures that producer and analyzer derive from it.
SELECT *,
    CASE WHEN freeflow_speed > 0
        THEN greatest(0, least(1, current_speed / freeflow_speed)) ELSE 1 END
        AS raw_ratio,
    printf('%.3f', raw_ratio)::DOUBLE AS ratio,
    trunc(50 + (1 - raw_ratio) * 450)::INT AS vehicles,
    CASE
        WHEN current_speed < 12 OR raw_ratio < 0.6 THEN 'HIGH'
        WHEN current_speed < 20 OR raw_ratio < 0.8 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS producer_level,
    CASE
        WHEN current_speed < 12 OR ratio < 0.6 THEN 'HIGH'
        WHEN current_speed < 20 OR ratio < 0.8 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS analyzer_level
FROM {{parsed_responses}}
WHERE outcome = 'ok'
