-- The true numbers that the customer rollup estimates.
SELECT bit_count(grouping(order_year, order_month, category, sub_category))::int AS rollup_level,
    order_year, order_month, category, sub_category,
    count(*) AS fact_rows, count(DISTINCT customer_id) AS customers
FROM {{product_sales}}
GROUP BY ROLLUP (order_year, order_month, category, sub_category)
HAVING count(*) > 0
