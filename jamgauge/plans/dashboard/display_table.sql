SELECT row_number() OVER (ORDER BY location) AS position,
    * REPLACE (coalesce(printf('%.2f', ratio), '') AS ratio)
FROM {{latest_per_location}}
