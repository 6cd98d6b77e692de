-- Averages are rounded in whole cents or tenths, because DuckDB divides decimals as doubles.
WITH running AS (
    SELECT *, sum(cents) OVER whole_year AS year_cents,
        sum(cents) OVER by_category AS category_cents, count(cents) OVER by_category AS categories,
        sum(cents) OVER by_sub AS sub_cents, count(cents) OVER by_sub AS subs
    FROM {{rollup_totals}}
    WINDOW whole_year AS (PARTITION BY rollup_level, order_year ORDER BY order_month NULLS LAST),
        by_category AS (
            PARTITION BY rollup_level, order_year, category ORDER BY order_month NULLS LAST),
        by_sub AS (
            PARTITION BY rollup_level, order_year, sub_category ORDER BY order_month NULLS LAST)
)
SELECT rollup_level, order_year, order_month, category, sub_category, total_orders,
    units::bigint AS total_quantity,
    (((20 * units + sign(units) * unit_rows) // (2 * unit_rows))::decimal(30, 0) * 0.1)
        ::decimal(20, 1) AS avg_quantity_per_order,
    (cents::decimal(30, 0) * 0.01)::decimal(30, 2) AS total_sales,
    (((2 * cents + sign(cents) * cent_rows) // (2 * cent_rows))::decimal(30, 0) * 0.01)
        ::decimal(20, 2) AS average_sales_per_order,
    (year_cents::decimal(30, 0) * 0.01)::decimal(38, 2) AS running_total_by_category_by_month_year,
    (((2 * category_cents + sign(category_cents) * categories) // (2 * categories))::decimal(30, 0)
        * 0.01)::decimal(30, 2) AS avg_sales_by_category,
    (sub_cents::decimal(30, 0) * 0.01)::decimal(38, 2) AS total_sales_by_sub_category_by_year,
    (((2 * sub_cents + sign(sub_cents) * subs) // (2 * subs))::decimal(30, 0) * 0.01)
        ::decimal(30, 2) AS avg_sales_by_sub_category
FROM running
