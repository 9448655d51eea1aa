SELECT reading_id, location, event_ts, congestion_level AS old_level,
    CASE
        WHEN current_speed < 12 OR ratio < 0.6 THEN 'HIGH'
        WHEN current_speed < 20 OR ratio < 0.8 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS new_level
FROM readings
WHERE ratio IS NOT NULL AND old_level IS DISTINCT FROM new_level
