SELECT * EXCLUDE (message_id, event_ts) REPLACE (nullif(timestamp, '') AS timestamp)
FROM {{classified_readings}}
