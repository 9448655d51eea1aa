-- Every non-blank line of every file, numbered and split into fields.
WITH lines AS (
    SELECT file_name, unnest(kept) AS line, generate_subscripts(kept, 1) AS line_no
    FROM (
        SELECT file_name,
            list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: trim(l, e' \t\r') <> '')
                AS kept
        FROM csv_files
    )
)
SELECT file_name, line_no,
    NOT regexp_full_match(line || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS open_quote,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
FROM lines
