SELECT feed, column_name, raw_value, count(*) AS row_count, min(loaded_at) AS first_loaded_at
FROM (
    SELECT 'orders' AS feed, raw.loaded_at,
        unnest(['row_id', 'order_date', 'ship_date', 'postal_code', 'sales', 'quantity',
            'cost_percent']) AS column_name,
        unnest([raw.row_id, raw.order_date, raw.ship_date, raw.postal_code, raw.sales, raw.quantity,
            raw.cost_percent]) AS raw_value,
        unnest([typed.row_id::text, typed.order_date::text, typed.ship_date::text,
            typed.postal_code::text, typed.sales::text, typed.quantity::text,
            typed.cost_percent::text]) AS value
    FROM {{typed_orders}}
    UNION ALL
    SELECT 'employees', raw.loaded_at, unnest(['emp_id', 'age', 'hire_date']),
        unnest([raw.emp_id, raw.age, raw.hire_date]),
        unnest([typed.emp_id::text, typed.age::text, typed.hire_date::text])
    FROM {{typed_employees}})
WHERE raw_value IS NOT NULL AND value IS NULL
GROUP BY ALL
