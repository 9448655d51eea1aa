SELECT location, CASE WHEN weekend THEN 'weekend' ELSE 'weekday' END AS day_type, hour_of_day,
    count(*) AS n_readings,
    count(DISTINCT event_ts::DATE) AS n_days,
    quantile_cont(current_speed, 0.25) AS p25_speed,
    quantile_cont(current_speed, 0.5) AS median_speed,
    quantile_cont(current_speed, 0.75) AS p75_speed,
    count(*) FILTER (congestion_level = 'HIGH') / count(*) AS high_share
FROM {{measured_readings}}
GROUP BY location, weekend, hour_of_day
