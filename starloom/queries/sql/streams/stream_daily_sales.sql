SELECT order_date, ship_mode, count(*) AS order_count,
    coalesce(sum(quantity), 0)::bigint AS total_quantity,
    coalesce(sum(sales), 0)::decimal(30, 2) AS total_sales
FROM {{stream_dedupe_orders}}
WHERE order_date IS NOT NULL
GROUP BY ALL
