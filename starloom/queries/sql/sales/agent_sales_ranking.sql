WITH agents AS (
    SELECT year(order_date)::int AS yr, quarter(order_date)::int AS quarter_of_yr, emp_id,
        last_name,
        job_title, count(*) AS order_count, coalesce(sum(sales), 0)::decimal(30, 2) AS total_sales
    FROM {{vw_orders_finance}}
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY yr, quarter_of_yr ORDER BY total_sales DESC)::int AS sales_rank,
    total_sales::double / nullif(sum(total_sales) OVER (PARTITION BY yr, quarter_of_yr), 0)::double
        AS sales_share
FROM agents
