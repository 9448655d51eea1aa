SELECT topic_partition,
    lag(topic_offset) OVER in_order + 1 AS first_missing,
    topic_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing,
    lag(max(arrived_at)) OVER in_order AS lost_after,
    min(arrived_at) AS resumed_at
FROM topic_messages
GROUP BY topic_partition, topic_offset
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY n_missing > 0
