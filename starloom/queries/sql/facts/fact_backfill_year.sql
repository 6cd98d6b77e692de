SELECT * FROM {{fact_orders_incremental}} WHERE order_date_id // 10000 IS DISTINCT FROM 2019
UNION ALL
SELECT * FROM {{last_candidates}} WHERE order_date_id // 10000 = 2019
