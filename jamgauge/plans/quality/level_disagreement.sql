SELECT DISTINCT response_id, location, timestamp, current_speed, freeflow_speed,
    raw_ratio, ratio, producer_level, analyzer_level
FROM {{derived_responses}}
WHERE producer_level <> analyzer_level
