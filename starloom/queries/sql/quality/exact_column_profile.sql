-- The raw column profile with true distinct counts in place of estimates.
SELECT loaded_at, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, max(length(value))::int AS max_length,
    count(DISTINCT value) AS distinct_values
FROM (SELECT * EXCLUDE (updated_at) FROM {{raw_orders}})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
GROUP BY ALL
