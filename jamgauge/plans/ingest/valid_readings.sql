SELECT * FROM {{parse_messages}}
WHERE location <> '' AND vehicles > 0 AND ratio IS NOT NULL
