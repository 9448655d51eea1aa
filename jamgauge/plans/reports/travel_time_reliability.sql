SELECT location, count(*) AS n_readings,
    avg(stretch) AS travel_time_index,
    quantile_cont(stretch, 0.95) AS planning_time_index,
    list_avg(list(stretch ORDER BY stretch DESC)[1:(count(*) + 19) // 20]) AS misery_index
FROM (
    SELECT location, greatest(freeflow_speed / current_speed, 1) AS stretch
    FROM readings
    WHERE location <> '' AND current_speed > 0 AND freeflow_speed > 0
        AND isfinite(current_speed) AND isfinite(freeflow_speed)
)
GROUP BY location
