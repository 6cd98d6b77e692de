SELECT * EXCLUDE (is_current) FROM {{dim_employees_history}} WHERE is_current = 1
