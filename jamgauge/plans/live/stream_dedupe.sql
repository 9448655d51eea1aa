SELECT DISTINCT * EXCLUDE (message_id, event_ts) FROM {{classified_readings}}
