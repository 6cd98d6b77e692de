SELECT DISTINCT ON (order_id, order_date, ship_date, ship_mode, sales, quantity, cost_percent) *
FROM {{stg_orders}}
ORDER BY updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
