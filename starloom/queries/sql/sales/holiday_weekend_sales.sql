WITH kinds AS (
    SELECT yr, weekend_flag, holiday_flag, count(DISTINCT date_id) AS day_count,
        count(fct_primary_key) AS order_count, coalesce(sum(sales * 100), 0)::hugeint AS cents
    FROM {{dim_date}} LEFT JOIN {{fact_orders}} ON order_date_id = date_id
    GROUP BY ALL
)
SELECT * EXCLUDE (cents), (cents::decimal(30, 0) * 0.01)::decimal(30, 2) AS total_sales,
    (((2 * cents + sign(cents) * day_count) // (2 * day_count))::decimal(30, 0) * 0.01)
        ::decimal(30, 2) AS sales_per_day
FROM kinds
