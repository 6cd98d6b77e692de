WITH months AS (
    SELECT n, order_date_id // 10000 AS order_year, order_date_id // 100 % 100 AS order_month,
        count(*) AS order_count, coalesce(sum(quantity), 0)::bigint AS total_quantity,
        coalesce(sum(sales), 0)::decimal(30, 2) AS total_sales
    FROM {{fact_after_each_run candidates_by_fact_key=candidates_by_order}}
    WHERE order_date_id IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT order_year, order_month, max(run_at) AS changed_at
    FROM (FROM months EXCEPT SELECT * REPLACE (n + 1 AS n) FROM months)
    JOIN {{runs}} USING (n)
    GROUP BY ALL
)
SELECT * EXCLUDE (n)
FROM months JOIN changes USING (order_year, order_month)
WHERE n = (SELECT count(*) FROM {{build_runs}})
