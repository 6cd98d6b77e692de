SELECT yr, region, category,
    row_number() OVER (
        PARTITION BY yr, region, category ORDER BY coalesce(sum(sales), 0) DESC, product_name
    )::int AS sales_rank,
    product_name, coalesce(sum(sales), 0)::decimal(30, 2) AS total_sales,
    coalesce(sum(quantity), 0)::bigint AS total_quantity
FROM {{fact_orders_row_level_detail}}
GROUP BY yr, region, category, product_name
QUALIFY sales_rank <= 10
