WITH cuts AS (
    SELECT ratio_cut, unnest([8, 10, 12, 14, 16]) AS speed_cut
    FROM (SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7])::DOUBLE AS ratio_cut)
), judged AS (
    SELECT ratio_cut, speed_cut, location,
        coalesce(ratio < ratio_cut OR current_speed < speed_cut, false) AS high,
        coalesce(ratio < 0.6 OR current_speed < 12, false) AS high_now
    FROM cuts LEFT JOIN readings ON location <> '' AND vehicles > 0 AND ratio IS NOT NULL
)
SELECT ratio_cut, speed_cut,
    count(*) FILTER (high) AS n_high,
    count(DISTINCT location) FILTER (high) AS n_high_locations,
    count(*) FILTER (high AND NOT high_now) AS n_gained,
    count(*) FILTER (high_now AND NOT high) AS n_lost
FROM judged
GROUP BY ratio_cut, speed_cut
