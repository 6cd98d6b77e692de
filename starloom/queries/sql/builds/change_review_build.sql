WITH old AS (FROM {{fact_orders}}), new AS (FROM {{fact_orders stg_orders=stg_orders_text_postal}}),
sides AS (
    SELECT 0 AS gain, * FROM (FROM old INTERSECT FROM new)
    UNION ALL SELECT -1, * FROM (FROM old EXCEPT FROM new)
    UNION ALL SELECT 1, * FROM (FROM new EXCEPT FROM old)
)
SELECT order_date_id // 10000 AS order_year,
    count(*) FILTER (gain = 0) AS same_rows,
    count(*) FILTER (gain < 0) AS only_production,
    count(*) FILTER (gain > 0) AS only_candidate,
    coalesce(sum(gain * sales), 0)::decimal(30, 2) AS sales_change
FROM sides
GROUP BY 1
