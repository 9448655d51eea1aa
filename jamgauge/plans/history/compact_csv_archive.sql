SELECT coalesce(strftime(event_ts, '%Y-%m-%d'), 'undated') AS day,
    count(*) AS n_rows,
    count(DISTINCT file_name) AS n_source_files,
    count(DISTINCT location) AS n_locations,
    sum(vehicles) AS sum_vehicles,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM {{timed_csv_readings}}
GROUP BY day
