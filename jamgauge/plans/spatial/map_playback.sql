SELECT frame_ts, location, lat, lon, reading_id, event_ts, congestion_level, vehicles,
    nullif(current_speed, 'NaN'::DOUBLE) AS current_speed
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) + INTERVAL 15 MINUTE * unnest(range(5))
        AS frame_ts
    FROM readings JOIN locations USING (location)
    WHERE congestion_level IN ('HIGH', 'MEDIUM', 'LOW')
)
WHERE event_ts <= frame_ts AND frame_ts < event_ts + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY frame_ts, location ORDER BY event_ts DESC, reading_id DESC
) = 1
