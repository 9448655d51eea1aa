SELECT date_trunc('minute', message.arrived_at) AS minute_start,
    CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN event_ts IS NULL THEN 'undated'
        WHEN event_ts > message.arrived_at THEN 'ahead'
        WHEN event_ts < message.arrived_at - INTERVAL 600 SECOND THEN 'late'
        ELSE 'on_time'
    END AS outcome,
    count(*) AS n_messages,
    coalesce(sum(octet_length(message.value)), 0)::BIGINT AS n_bytes
FROM topic_messages AS message
LEFT JOIN {{quarantine_messages}} USING (message_id)
LEFT JOIN {{classified_readings}} USING (message_id)
GROUP BY ALL
