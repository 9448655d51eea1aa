SELECT date_trunc('hour', arrived_at) AS hour_start,
    CASE WHEN (doc ->> 'congestion_level') IN ('HIGH', 'MEDIUM', 'LOW')
        THEN doc ->> 'congestion_level' ELSE 'other' END AS sent_level,
    congestion_level AS level,
    count(*) AS n_messages,
    min(current_speed) FILTER (isfinite(current_speed)) AS min_speed,
    max(current_speed) FILTER (isfinite(current_speed)) AS max_speed,
    min(ratio) FILTER (isfinite(ratio)) AS min_ratio,
    max(ratio) FILTER (isfinite(ratio)) AS max_ratio
FROM {{classified_readings}} JOIN {{message_documents}} USING (message_id)
GROUP BY ALL
