SELECT DISTINCT response_id, location, vehicles, producer_level AS congestion_level,
    current_speed, freeflow_speed, ratio, confidence, timestamp
FROM {{derived_responses}}
