-- Each raw order as `raw`, and as `typed` with null in place of every unreadable value.
SELECT raw, struct_pack(
    row_id := if(regexp_full_match(row_id, ' *[+-]?\d{1,18} *'), try_cast(row_id AS bigint), NULL),
    order_date := if(regexp_full_match(order_date, ' *\d{4}-\d\d-\d\d *')
        AND order_date NOT LIKE '%0000-%',
        try_cast(order_date AS date), NULL),
    ship_date := if(regexp_full_match(ship_date, ' *\d{4}-\d\d-\d\d *')
        AND ship_date NOT LIKE '%0000-%',
        try_cast(ship_date AS date), NULL),
    postal_code := if(regexp_full_match(postal_code, ' *[+-]?\d{1,18} *'),
        try_cast(postal_code AS bigint), NULL),
    sales := if(regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
        try_cast(sales AS decimal(20, 2)), NULL),
    quantity := if(regexp_full_match(quantity, ' *[+-]?\d{1,18} *'),
        try_cast(quantity AS bigint), NULL),
    cost_percent := if(regexp_full_match(cost_percent, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
        try_cast(try_cast(cost_percent AS decimal(20, 2)) AS decimal(3, 2)), NULL)) AS typed
FROM {{raw_orders}} raw
