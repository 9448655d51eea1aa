WITH target AS (
    SELECT location, event_ts, vehicles::DOUBLE AS vehicles, congestion_level,
        nullif(current_speed, 'NaN'::DOUBLE) AS current_speed,
        nullif(freeflow_speed, 'NaN'::DOUBLE) AS freeflow_speed,
        nullif(ratio, 'NaN'::DOUBLE) AS ratio,
        nullif(confidence, 'NaN'::DOUBLE) AS confidence
    FROM readings
    WHERE location <> '' AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location, event_ts ORDER BY reading_id DESC) = 1
), source AS (
    SELECT location, event_ts, vehicles, congestion_level,
        current_speed, freeflow_speed, ratio, confidence
    FROM {{timed_csv_readings}}
    JOIN csv_files USING (file_name)
    WHERE location IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, event_ts ORDER BY modified_at DESC, file_name DESC, record_no DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM target ANTI JOIN source USING (location, event_ts)
UNION ALL
SELECT *, 'updated' FROM source SEMI JOIN target USING (location, event_ts)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN target USING (location, event_ts)
