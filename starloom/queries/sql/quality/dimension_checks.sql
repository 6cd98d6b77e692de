WITH staff AS MATERIALIZED (FROM {{dim_employees_history}}),
products AS MATERIALIZED (FROM {{dim_products_history}}),
staff_now AS (SELECT * EXCLUDE (is_current, updated_at) FROM staff WHERE is_current = 1),
products_now AS (SELECT * EXCLUDE (is_current, updated_at) FROM products WHERE is_current = 1),
results AS (
    SELECT 'dim_customers_history' AS model, 'not_null' AS check_name, *
    FROM {{null_counts model=dim_customers_history}}
    UNION ALL SELECT 'dim_employees_history', 'not_null', * FROM {{null_counts model=staff}}
    UNION ALL SELECT 'dim_products_history', 'not_null', * FROM {{null_counts model=products}}
    UNION ALL SELECT 'dim_location', 'not_null', * FROM {{null_counts model=dim_location}}
    UNION ALL SELECT 'dim_employees_current', 'not_null', * FROM {{null_counts model=staff_now}}
    UNION ALL SELECT 'dim_products_current', 'not_null', * FROM {{null_counts model=products_now}}
    UNION ALL
    SELECT 'dim_date', 'not_null', * FROM {{null_counts model=dim_date}}
    WHERE column_name <> 'date_day'
    UNION ALL
    SELECT 'dim_date', 'unique', * FROM {{repeat_counts model=dim_date}}
    WHERE column_name = 'date_id'
    UNION ALL
    SELECT 'dim_location', 'unique', * FROM {{repeat_counts model=dim_location}}
    WHERE column_name = 'location_surr_id'
    UNION ALL
    SELECT 'dim_products_current', 'unique', * FROM {{repeat_counts model=products_now}}
    WHERE column_name = 'prod_surr_id'
    UNION ALL
    SELECT 'dim_employees_current', 'unique', * FROM {{repeat_counts model=staff_now}}
    WHERE column_name IN ('emp_surr_id', 'emp_id')
    UNION ALL
    SELECT 'dim_employees_history', 'accepted_values', 'status', count(DISTINCT status) FROM staff
    WHERE status NOT IN ('A', 'T', 'L/A')
    UNION ALL
    SELECT 'dim_employees_current', 'accepted_values', 'status', count(DISTINCT status)
    FROM staff_now
    WHERE status NOT IN ('A', 'T', 'L/A')
    UNION ALL
    SELECT 'dim_location', 'accepted_values', 'region', count(DISTINCT region) FROM {{dim_location}}
    WHERE region NOT IN ('East', 'West', 'Central', 'South')
)
SELECT *, failures = 0 AS passed FROM results
