WITH judged AS (
    SELECT location,
        CASE
            WHEN current_speed < 12 OR ratio < 0.6 THEN 'HIGH'
            WHEN current_speed < 20 OR ratio < 0.8 THEN 'MEDIUM'
        END AS level,
        coalesce(current_speed < if(level = 'HIGH', 12, 20), false) AS by_speed,
        ratio < if(level = 'HIGH', 0.6, 0.8) AS by_ratio
    FROM readings
    WHERE location <> '' AND vehicles > 0 AND ratio IS NOT NULL
)
SELECT location, level, count(*) AS n_readings,
    count(*) FILTER (NOT by_ratio) AS n_speed_only,
    count(*) FILTER (NOT by_speed) AS n_ratio_only,
    count(*) FILTER (by_speed AND by_ratio) AS n_both
FROM judged
WHERE level IS NOT NULL
GROUP BY location, level
