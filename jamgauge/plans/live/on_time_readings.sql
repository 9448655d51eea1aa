-- The readings that arrived within ten minutes, with their five-minute window.
SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start
FROM {{arrived_readings}}
WHERE arrived_at BETWEEN event_ts AND event_ts + INTERVAL 600 SECOND
