SELECT DISTINCT order_id, order_date, ship_date, ship_mode, sales, quantity, cost_percent
FROM {{stg_orders}}
