WITH baselines AS (
    SELECT location, weekend, hour_of_day, median(current_speed) AS typical_speed
    FROM {{measured_readings}}
    GROUP BY location, weekend, hour_of_day
    HAVING count(*) >= 5
)
SELECT message_id, location, event_ts, congestion_level, current_speed, typical_speed
FROM (
    SELECT *, isodow(event_ts) >= 6 AS weekend, hour(event_ts) AS hour_of_day
    FROM {{classified_readings}}
)
JOIN baselines USING (location, weekend, hour_of_day)
WHERE isfinite(current_speed) AND current_speed < 0.75 * typical_speed
