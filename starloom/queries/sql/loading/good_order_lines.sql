-- The good lines of all order deliveries, as raw rows.
SELECT fields[1] AS row_id, fields[2] AS order_id, fields[3] AS order_date, fields[4] AS ship_date,
    fields[5] AS ship_mode, fields[6] AS customer_id, fields[7] AS customer_name,
    fields[8] AS sales_agent_id, fields[9] AS country_region, fields[10] AS city,
    fields[11] AS state, fields[12] AS postal_code, fields[13] AS region, fields[14] AS product_id,
    fields[15] AS category, fields[16] AS sub_category, fields[17] AS product_name,
    fields[18] AS sales, fields[19] AS quantity, fields[20] AS cost_percent,
    try_cast(fields[21] AS timestamp) AS updated_at, arrived_at AS loaded_at, file_name
FROM {{delivered_lines}}
WHERE feed = 'orders' AND is_data AND reason IS NULL
