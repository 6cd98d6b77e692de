WITH series AS (
    SELECT date_day, kind.category, count(fct_primary_key) AS order_count,
        coalesce(sum(sales), 0)::decimal(30, 2) AS day_sales
    FROM {{dim_date}}
    JOIN (SELECT DISTINCT category FROM {{product_extract}}) kind ON kind.category IS NOT NULL
    LEFT JOIN {{product_sales}} sold ON order_date_id = date_id AND sold.category = kind.category
    GROUP BY ALL
)
SELECT *,
    sum(day_sales) OVER (PARTITION BY category ORDER BY date_day RANGE INTERVAL 6 DAYS PRECEDING)
        AS sales_7d,
    sum(day_sales) OVER (PARTITION BY category, year(date_day) ORDER BY date_day) AS sales_ytd
FROM series
