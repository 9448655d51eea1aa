WITH settings (setting, high_speed, medium_speed, high_ratio, medium_ratio) AS (
    VALUES ('standard', 12, 20, 0.6::DOUBLE, 0.8::DOUBLE), ('custom', 10, 16, 0.5, 0.7)
), judged AS (
    SELECT *,
        CASE
            WHEN current_speed < high_speed OR ratio < high_ratio THEN 'HIGH'
            WHEN current_speed < medium_speed OR ratio < medium_ratio THEN 'MEDIUM'
            ELSE 'LOW'
        END AS level,
        CASE
            WHEN current_speed < high_speed OR raw_ratio < high_ratio THEN 'HIGH'
            WHEN current_speed < medium_speed OR raw_ratio < medium_ratio THEN 'MEDIUM'
            ELSE 'LOW'
        END AS sender_level,
        CASE WHEN regexp_full_match(timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(timestamp AS TIMESTAMP) END AS event_ts
    FROM {{derived_responses}}, settings
    WHERE location <> ''
), mapped AS (
    SELECT setting, location, level AS map_level
    FROM judged SEMI JOIN locations USING (location)
    QUALIFY row_number() OVER (
        PARTITION BY setting, location
        ORDER BY event_ts DESC NULLS LAST, current_speed, ratio, vehicles DESC
    ) = 1
), accepted AS (
    SELECT * FROM judged
    WHERE event_ts <= fetched_at
    QUALIFY event_ts > coalesce(max(event_ts) OVER (
        PARTITION BY setting, location ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT setting, location, event_ts,
    lag(level) OVER (PARTITION BY setting, location ORDER BY event_ts) AS previous_level,
    level, sender_level, map_level
FROM accepted LEFT JOIN mapped USING (setting, location)
QUALIFY coalesce(level <> previous_level, level = 'HIGH')
