SELECT order_date_id // 10000 AS order_year, order_date_id // 100 % 100 AS order_month,
    category, sub_category, fact.*
FROM {{fact_orders}} fact
JOIN {{product_extract}} USING (prod_surr_id)
WHERE order_date_id BETWEEN 20170101 AND 20201231
