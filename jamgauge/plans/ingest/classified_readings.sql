SELECT message_id, location, vehicles,
    CASE
        WHEN current_speed < 12 OR ratio < 0.6 THEN 'HIGH'
        WHEN current_speed < 20 OR ratio < 0.8 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS congestion_level,
    current_speed, freeflow_speed, ratio, confidence, timestamp,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(timestamp AS TIMESTAMP) END AS event_ts
FROM {{valid_readings}}
