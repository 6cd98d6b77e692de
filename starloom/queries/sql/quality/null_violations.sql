SELECT row_id, order_id, loaded_at, concat_ws(',',
    if(order_id IS NULL, 'order_id', NULL), if(order_date IS NULL, 'order_date', NULL),
    if(ship_date IS NULL, 'ship_date', NULL), if(ship_mode IS NULL, 'ship_mode', NULL),
    if(customer_id IS NULL, 'customer_id', NULL), if(customer_name IS NULL, 'customer_name', NULL),
    if(emp_id IS NULL, 'emp_id', NULL), if(country_region IS NULL, 'country_region', NULL),
    if(city IS NULL, 'city', NULL), if(state IS NULL, 'state', NULL),
    if(postal_code IS NULL, 'postal_code', NULL), if(region IS NULL, 'region', NULL),
    if(product_id IS NULL, 'product_id', NULL), if(category IS NULL, 'category', NULL),
    if(sub_category IS NULL, 'sub_category', NULL), if(product_name IS NULL, 'product_name', NULL)
) AS null_columns
FROM {{stg_orders}}
WHERE null_columns <> ''
