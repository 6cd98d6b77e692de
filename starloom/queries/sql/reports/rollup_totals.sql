SELECT bit_count(grouping(order_year, order_month, category, sub_category))::int AS rollup_level,
    order_year, order_month, category, sub_category, count(order_id) AS total_orders,
    sum(quantity) AS units, count(quantity) AS unit_rows,
    sum(sales * 100)::hugeint AS cents, count(sales) AS cent_rows
FROM {{product_sales}}
GROUP BY ROLLUP (order_year, order_month, category, sub_category)
HAVING count(*) > 0
