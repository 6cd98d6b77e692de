SELECT snapshot, key_id, key_name, count(DISTINCT attributes) AS variants, count(*) AS row_count
FROM (
    SELECT 'customers' AS snapshot, customer_id AS key_id, NULL::text AS key_name,
        [customer_name] AS attributes
    FROM {{stg_orders}}
    UNION ALL
    SELECT 'products', product_id, product_name, [category, sub_category]
    FROM {{raw_orders}} WHERE product_name IS NOT NULL
    UNION ALL
    SELECT 'employees', emp_id::text, NULL,
        [first_name, last_name, level, state, age::text, hire_date::text, job_title, status]
    FROM {{newest_staff}})
WHERE key_id IS NOT NULL
GROUP BY ALL HAVING variants > 1
