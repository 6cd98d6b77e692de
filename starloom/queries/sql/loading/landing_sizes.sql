-- The part of the landing listing that does not depend on the file system.
SELECT feed, file_name, sum(strlen(line_text) + 1)::bigint AS size_bytes
FROM {{delivered_lines}}
GROUP BY feed, file_name, arrived_at
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY feed, file_name)
