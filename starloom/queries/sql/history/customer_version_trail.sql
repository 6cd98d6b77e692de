SELECT customer_id, row_number() OVER newest_first::int AS recency, customer_name,
    lead(customer_name) OVER newest_first AS previous_name,
    CASE WHEN lead(valid_to) OVER newest_first IS NULL THEN 'first'
        WHEN valid_from > lead(valid_to) OVER newest_first THEN 'returned'
        ELSE 'renamed' END AS reason,
    valid_from, valid_to
FROM {{dim_customers_history}}
WINDOW newest_first AS (PARTITION BY customer_id ORDER BY valid_from DESC)
QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
