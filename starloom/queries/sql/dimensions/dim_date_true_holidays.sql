WITH days AS (
    SELECT unnest(generate_series(make_date(min(yr), 1, 1), make_date(max(yr), 12, 31),
        INTERVAL 1 DAY))::date AS date_day
    FROM (SELECT unnest([year(order_date), year(ship_date)]) AS yr FROM {{stg_orders}})
)
SELECT *,
    (date_id % 10000 IN (101, 619, 704, 1111, 1225)
        OR [mth, day_of_wk, row_number() OVER alike] IN ([1, 1, 3], [9, 1, 1], [11, 4, 4])
        OR mth = 5 AND day_of_wk = 1 AND lead(date_id) OVER alike IS NULL)::int AS holiday_flag
FROM {{calendar_parts}}
WINDOW alike AS (PARTITION BY yr, mth, day_of_wk ORDER BY date_id)
