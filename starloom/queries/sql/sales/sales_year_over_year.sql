WITH months AS (
    SELECT order_year AS yr, order_month AS mth, category,
        coalesce(sum(sales), 0)::decimal(30, 2) AS total_sales
    FROM {{product_sales}}
    GROUP BY ALL
)
SELECT this.*, last.total_sales AS prior_sales,
    (this.total_sales - last.total_sales)::double / nullif(last.total_sales, 0)::double AS growth
FROM months this
LEFT JOIN months last ON last.yr = this.yr - 1 AND last.mth = this.mth
    AND last.category IS NOT DISTINCT FROM this.category
