WITH onsets AS (
    SELECT location, event_ts, count(*) OVER (PARTITION BY location) AS n_onsets
    FROM {{level_steps}}
    WHERE congestion_level = 'HIGH' AND previous_level <> 'HIGH'
        AND event_ts <= previous_ts + INTERVAL 60 MINUTE
), followed AS (
    SELECT here AS source, there AS target, a.n_onsets,
        (epoch_us(min(b.event_ts)) - epoch_us(a.event_ts)) / 1e6 AS lag_seconds
    FROM {{neighbours}}
    JOIN onsets AS a ON a.location = here
    JOIN onsets AS b ON b.location = there
    WHERE b.event_ts > a.event_ts AND b.event_ts <= a.event_ts + INTERVAL 30 MINUTE
    GROUP BY here, there, a.n_onsets, a.event_ts
)
SELECT source, target, n_onsets, count(*) AS n_followed, avg(lag_seconds) AS avg_lag_seconds
FROM followed
GROUP BY source, target, n_onsets
