SELECT message_id, arrived_at,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN coalesce(location, '') = '' THEN 'no_location'
        WHEN vehicles IS NULL THEN 'no_vehicles'
        WHEN vehicles <= 0 THEN 'vehicles_not_positive'
        WHEN ratio IS NULL THEN 'no_ratio'
    END AS reason,
    value
FROM {{message_documents}}
JOIN {{parse_messages}} USING (message_id)
WHERE reason IS NOT NULL
