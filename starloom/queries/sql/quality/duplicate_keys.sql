SELECT 'stg_orders' AS model, order_id AS key_value, count(*) AS row_count,
    count(DISTINCT compared) AS distinct_rows
FROM (SELECT * EXCLUDE (updated_at, loaded_at) FROM {{stg_orders}}) compared
GROUP BY order_id HAVING count(order_id) > 1
UNION ALL
SELECT 'stg_employees', emp_id::text, count(*), count(DISTINCT compared)
FROM (SELECT * EXCLUDE (updated_at, loaded_at) FROM {{newest_staff}}) compared
GROUP BY emp_id HAVING count(emp_id) > 1
