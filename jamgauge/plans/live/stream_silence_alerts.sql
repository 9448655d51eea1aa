SELECT location, arrived_at AS silent_since,
    lead(arrived_at) OVER (PARTITION BY location ORDER BY arrived_at) AS resumed_at
FROM {{arrived_readings}}
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > silent_since + INTERVAL 300 SECOND
