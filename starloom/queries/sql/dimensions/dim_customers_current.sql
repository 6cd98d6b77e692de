SELECT * EXCLUDE (is_current) FROM {{dim_customers_history}} WHERE is_current = 1
