WITH shown AS (SELECT row_id, order_id, order_date, ship_date, sales, quantity FROM {{stg_orders}})
SELECT 'positive_sales' AS rule_name, * FROM shown WHERE sales <= 0
UNION ALL SELECT 'positive_quantity', * FROM shown WHERE quantity <= 0
UNION ALL SELECT 'ships_after_order', * FROM shown WHERE ship_date < order_date
