WITH centred AS (
    SELECT *, median(current_speed) OVER peers AS median_speed
    FROM {{measured_readings}}
    WINDOW peers AS (PARTITION BY location, weekend, hour_of_day)
    QUALIFY count(*) OVER peers >= 8
)
SELECT reading_id, location, event_ts, current_speed, median_speed,
    median(abs(current_speed - median_speed)) OVER (PARTITION BY location, weekend, hour_of_day)
        AS mad,
    (current_speed - median_speed) / (1.4826 * greatest(mad, 1)) AS score
FROM centred
QUALIFY abs(score) > 3.5
