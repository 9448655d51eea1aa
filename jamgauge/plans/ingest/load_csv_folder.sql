SELECT * FROM {{csv_records}} WHERE vehicles IS NOT NULL
