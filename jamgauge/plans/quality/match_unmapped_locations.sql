-- DuckDB's levenshtein counts bytes, so each pair is first respelt with one byte per character.
WITH unmapped AS (
    SELECT location, lower(trim(location, ' ')) AS plain, count(*) AS n_readings
    FROM readings ANTI JOIN locations USING (location)
    WHERE location <> ''
    GROUP BY location
), known AS (
    SELECT location AS suggestion, lower(trim(location, ' ')) AS known_plain FROM locations
), pairs AS (
    SELECT location, suggestion,
        array_to_string(list_distinct(string_split(plain || known_plain, '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
        levenshtein(translate(plain, alphabet, bytes), translate(known_plain, alphabet, bytes))::INT
            AS distance
    FROM unmapped JOIN known ON abs(length(plain) - length(known_plain)) <= 2
)
SELECT location, n_readings, suggestion, distance
FROM unmapped LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (location)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY distance, suggestion) = 1
