-- Readings with a place, a time and a known level.
SELECT * FROM readings
WHERE location <> '' AND event_ts IS NOT NULL AND congestion_level IN ('HIGH', 'MEDIUM', 'LOW')
