WITH sent AS (
    SELECT loaded_at, count(*) AS row_count, max(updated_at) AS max_updated_at
    FROM {{raw_orders}} GROUP BY loaded_at
), kept AS (
    SELECT *, emp_id IS NOT NULL AND NOT (regexp_full_match(emp_id, ' *[+-]?\d{1,18} *')
        AND try_cast(emp_id AS bigint) IN (SELECT emp_id FROM {{employee_extract}})) AS is_unknown
    FROM {{stg_orders}}
)
SELECT sent.loaded_at, row_count, row_count - count(kept.loaded_at) AS rejected_rows,
    count(kept.loaded_at) FILTER (order_id IS NULL) AS null_order_ids,
    count(*) FILTER (sales <= 0 OR quantity <= 0) AS non_positive_rows,
    count(*) FILTER (is_unknown) AS unknown_agent_rows, max_updated_at
FROM sent LEFT JOIN kept ON kept.loaded_at = sent.loaded_at
GROUP BY sent.loaded_at, row_count, max_updated_at
