WITH calendar AS MATERIALIZED (FROM {{dim_date}}), shipments AS (
    SELECT placed.yr AS order_year, ship_mode, shipped.date_day - placed.date_day AS days,
        (SELECT count(*) FROM calendar
            WHERE date_id > order_date_id AND date_id <= ship_date_id
                AND weekend_flag = 0 AND holiday_flag = 0) AS working_days
    FROM {{fact_orders}}
    JOIN calendar placed ON placed.date_id = order_date_id
    JOIN calendar shipped ON shipped.date_id = ship_date_id
    WHERE ship_date_id >= order_date_id
)
SELECT order_year, ship_mode, count(*) AS order_count, avg(days) AS avg_days,
    avg(working_days) AS avg_working_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100]::int AS p95_days
FROM shipments
GROUP BY order_year, ship_mode
