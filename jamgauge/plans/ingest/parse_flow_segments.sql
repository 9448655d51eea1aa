SELECT DISTINCT * EXCLUDE (fetched_at) FROM {{parsed_responses}}
