-- Every delivered line of both feeds, split into fields and judged.
WITH lines AS (
    SELECT 'orders' AS feed, 21 AS width, * FROM {{order_file_lines}}
    UNION ALL BY NAME
    SELECT 'employees' AS feed, 10 AS width, * FROM {{employee_file_lines}}
), split AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY feed, file_name, arrived_at) AS is_header,
        [nullif(CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
        ] AS fields
    FROM lines
)
SELECT *,
    NOT is_header AND NOT regexp_full_match(line_text, ' *') AS is_data,
    CASE
        WHEN len(fields) < width THEN 'too_few_fields'
        WHEN len(fields) > width THEN 'too_many_fields'
        WHEN fields[width] IS NULL THEN NULL
        WHEN NOT regexp_full_match(
                fields[width], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            OR starts_with(fields[width], '0000')
            OR try_cast(fields[width] AS timestamp) IS NULL THEN 'bad_timestamp'
    END AS reason
FROM split
