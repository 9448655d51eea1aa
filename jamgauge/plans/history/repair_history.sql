WITH mended AS (
    SELECT readings.*,
        CASE WHEN distance <= 1 THEN suggestion ELSE location END AS new_location,
        CASE WHEN current_speed BETWEEN 0 AND 200 THEN current_speed END AS speed,
        CASE WHEN freeflow_speed > 0 AND freeflow_speed <= 200 THEN freeflow_speed END AS freeflow,
        CASE WHEN speed > freeflow THEN 1 ELSE speed / freeflow END AS raw_ratio,
        coalesce(trunc(50 + (1 - raw_ratio) * 450)::INT, vehicles) AS new_vehicles,
        coalesce(printf('%.3f', raw_ratio)::DOUBLE, CASE WHEN isfinite(ratio) THEN ratio END)
            AS new_ratio,
        CASE
            WHEN new_ratio IS NULL THEN congestion_level
            WHEN speed < 12 OR new_ratio < 0.6 THEN 'HIGH'
            WHEN speed < 20 OR new_ratio < 0.8 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS new_level
    FROM readings LEFT JOIN {{match_unmapped_locations}} USING (location)
)
SELECT reading_id, new_location AS location, new_vehicles AS vehicles,
    new_level AS congestion_level, speed AS current_speed, freeflow AS freeflow_speed,
    new_ratio AS ratio, confidence, event_ts,
    concat_ws(
        ',',
        CASE WHEN new_location IS DISTINCT FROM mended.location THEN 'location' END,
        CASE WHEN new_vehicles IS DISTINCT FROM mended.vehicles THEN 'vehicles' END,
        CASE WHEN new_level IS DISTINCT FROM mended.congestion_level THEN 'congestion_level' END,
        CASE WHEN speed IS DISTINCT FROM mended.current_speed THEN 'current_speed' END,
        CASE WHEN freeflow IS DISTINCT FROM mended.freeflow_speed THEN 'freeflow_speed' END,
        CASE WHEN new_ratio IS DISTINCT FROM mended.ratio THEN 'ratio' END
    ) AS repairs
FROM mended
