WITH fact AS MATERIALIZED (FROM {{fact_with_agent}}), customers AS (FROM {{customer_extract}}),
orphans AS (
    SELECT 'cust_surr_id' AS column_name, cust_surr_id AS key_value
    FROM fact ANTI JOIN customers USING (cust_surr_id)
    UNION ALL
    SELECT 'customer_id', customer_id FROM fact ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'prod_surr_id', prod_surr_id FROM fact ANTI JOIN {{product_extract}} USING (prod_surr_id)
    UNION ALL
    SELECT 'location_surr_id', location_surr_id
    FROM fact ANTI JOIN {{dim_location}} USING (location_surr_id)
    UNION ALL
    SELECT 'emp_id', fact.emp_id FROM fact ANTI JOIN {{employee_extract}} e ON e.emp_id = agent
    UNION ALL
    SELECT 'order_date_id', order_date_id::text FROM fact
    WHERE order_date_id NOT BETWEEN 20170101 AND 20201231
    UNION ALL
    SELECT 'ship_date_id', ship_date_id::text FROM fact
    WHERE ship_date_id NOT BETWEEN 20170101 AND 20201231
)
SELECT *, count(*) AS fact_rows FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
