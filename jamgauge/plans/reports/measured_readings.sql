-- Readings with a place, a time and a finite speed, and their time of week.
SELECT *, isodow(event_ts) >= 6 AS weekend, hour(event_ts)::INT AS hour_of_day
FROM readings
WHERE location <> '' AND event_ts IS NOT NULL AND isfinite(current_speed)
