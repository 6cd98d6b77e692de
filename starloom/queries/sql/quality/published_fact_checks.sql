WITH keys AS (SELECT fct_primary_key FROM {{fact_orders}}), results AS (
    SELECT 'not_null' AS check_name, * FROM {{null_counts model=keys}}
    UNION ALL
    SELECT 'unique', * FROM {{repeat_counts model=keys}}
    UNION ALL
    SELECT 'relationships', column_name, count(key_value)
    FROM unnest(['cust_surr_id', 'customer_id', 'prod_surr_id', 'location_surr_id', 'emp_id',
        'order_date_id', 'ship_date_id']) AS t(column_name)
    LEFT JOIN {{orphan_keys}} USING (column_name)
    GROUP BY column_name
)
SELECT *, failures = 0 AS passed FROM results
