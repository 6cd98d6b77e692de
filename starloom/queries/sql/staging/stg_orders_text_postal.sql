-- The staged orders when the postal code stays text.
SELECT typed.row_id, raw.order_id, typed.order_date, typed.ship_date, raw.ship_mode,
    raw.customer_id, raw.customer_name, raw.sales_agent_id AS emp_id, raw.country_region, raw.city,
    raw.state, raw.postal_code, raw.region, raw.product_id, raw.category, raw.sub_category,
    raw.product_name, typed.sales, typed.quantity, typed.cost_percent, raw.updated_at, raw.loaded_at
FROM {{typed_orders}}
WHERE (raw.row_id IS NULL) = (typed.row_id IS NULL)
    AND (raw.order_date IS NULL) = (typed.order_date IS NULL)
    AND (raw.ship_date IS NULL) = (typed.ship_date IS NULL)
    AND (raw.sales IS NULL) = (typed.sales IS NULL)
    AND (raw.quantity IS NULL) = (typed.quantity IS NULL)
    AND (raw.cost_percent IS NULL) = (typed.cost_percent IS NULL)
