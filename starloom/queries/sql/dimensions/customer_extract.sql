SELECT DISTINCT ON (customer_id)
    md5(customer_id || '-' || coalesce(customer_name, '_null_')) AS cust_surr_id,
    customer_id, customer_name, updated_at
FROM {{stg_orders}}
WHERE customer_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST
