WITH steps AS {{speed_steps}}
SELECT *, (
    SELECT min(later.event_ts) FROM steps AS later
    WHERE later.location = slow.location AND later.event_ts > slow.event_ts
        AND later.current_speed >= 0.75 * slow.previous_speed
) AS recovered_at
FROM steps AS slow
WHERE event_ts <= previous_ts + INTERVAL 30 MINUTE
    AND previous_speed >= 20 AND current_speed <= previous_speed / 2
