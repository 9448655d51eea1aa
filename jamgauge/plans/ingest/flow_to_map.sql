SELECT location, lat, lon, level, vehicles, current_speed, color_r, color_g, color_b, radius
FROM {{derived_responses}}
JOIN locations USING (location)
JOIN {{dot_styles}} ON level = analyzer_level
WHERE location <> ''
QUALIFY row_number() OVER (
    PARTITION BY location
    ORDER BY
        CASE WHEN regexp_full_match(timestamp,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(timestamp AS TIMESTAMP) END DESC NULLS LAST,
        current_speed, ratio, vehicles DESC
) = 1
