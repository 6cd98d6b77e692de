WITH deliveries AS (
    SELECT feed, file_name, arrived_at,
        count(*) FILTER (is_data) AS data_lines,
        count(reason) FILTER (is_data) AS bad_lines
    FROM {{delivered_lines}}
    GROUP BY ALL
), judged AS (
    SELECT *, min(arrived_at) FILTER (bad_lines = 0) OVER (PARTITION BY feed, file_name) AS taken
    FROM deliveries
)
SELECT feed, file_name, arrived_at,
    CASE WHEN arrived_at > taken THEN 'skipped' WHEN arrived_at = taken THEN 'loaded'
        ELSE 'rejected' END AS status,
    data_lines, bad_lines,
    CASE WHEN arrived_at = taken THEN data_lines ELSE 0 END AS rows_loaded
FROM judged
