-- The same, reduced to one row per order id.
SELECT DISTINCT ON (n, row.order_id) n, row.order_id AS key, row
FROM {{candidates_by_fact_key}}
WHERE row.order_id IS NOT NULL
ORDER BY row.updated_at DESC NULLS LAST, row.order_date_id DESC NULLS LAST,
    row.ship_date_id DESC NULLS LAST, row.ship_mode DESC NULLS LAST, row.sales DESC NULLS LAST,
    row.quantity DESC NULLS LAST, row.cost_percent DESC NULLS LAST
