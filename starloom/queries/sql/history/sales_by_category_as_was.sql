WITH products AS MATERIALIZED (FROM {{dim_products_history}}), orders AS (
    SELECT *, (SELECT min(run_at) FROM {{build_runs}} WHERE run_at >= loaded_at) AS run_at
    FROM {{dedupe_orders}}
)
SELECT past.category AS category_then, open.category AS category_now, count(*) AS order_count,
    coalesce(sum(sales), 0)::decimal(30, 2) AS total_sales
FROM orders
LEFT JOIN products past ON past.product_id = orders.product_id
    AND past.product_name = orders.product_name
    AND past.valid_from <= run_at AND run_at < past.valid_to
LEFT JOIN products open ON open.product_id = orders.product_id
    AND open.product_name = orders.product_name AND open.is_current = 1
GROUP BY 1, 2
