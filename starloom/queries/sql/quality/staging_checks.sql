WITH sales_rows AS MATERIALIZED (FROM {{stg_orders}}),
staff AS MATERIALIZED (FROM {{newest_staff}}),
results AS (
    SELECT 'stg_orders' AS model, 'not_null' AS check_name, * FROM {{null_counts model=sales_rows}}
    WHERE column_name
        NOT IN ('row_id', 'sales', 'quantity', 'cost_percent', 'updated_at', 'loaded_at')
    UNION ALL
    SELECT 'stg_orders', 'unique', * FROM {{repeat_counts model=sales_rows}}
    WHERE column_name = 'order_id'
    UNION ALL
    SELECT 'stg_orders', 'positive_value', 'sales', count(*) FROM sales_rows WHERE sales <= 0
    UNION ALL
    SELECT 'stg_orders', 'positive_value', 'quantity', count(*) FROM sales_rows WHERE quantity <= 0
    UNION ALL
    SELECT 'stg_employees', 'not_null', * FROM {{null_counts model=staff}}
    WHERE column_name IN ('emp_id', 'first_name', 'last_name', 'age', 'hire_date', 'status')
    UNION ALL
    SELECT 'stg_employees', 'unique', * FROM {{repeat_counts model=staff}}
    WHERE column_name = 'emp_id'
    UNION ALL
    SELECT 'stg_employees', 'accepted_values', 'status', count(DISTINCT status) FROM staff
    WHERE status NOT IN ('A', 'T', 'L/A', 'SB')
    UNION ALL
    SELECT 'stg_location', 'not_null', * FROM {{null_counts model=stg_location}}
)
SELECT *, failures = 0 AS passed FROM results
