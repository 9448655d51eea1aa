SELECT location,
    lag(event_ts) OVER (PARTITION BY location ORDER BY event_ts) AS gap_start,
    event_ts AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM readings
WHERE location <> '' AND event_ts IS NOT NULL
QUALIFY gap_seconds > 3600
