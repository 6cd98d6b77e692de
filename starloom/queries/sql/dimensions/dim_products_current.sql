SELECT * EXCLUDE (is_current) FROM {{dim_products_history}} WHERE is_current = 1
