SELECT
    md5(concat_ws('-', coalesce(order_id, '_null_'), coalesce(order_date::text, '_null_'),
        coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '_null_'))) AS fct_primary_key,
    md5(coalesce(customer_id, '_null_') || '-' || coalesce(customer_name, '_null_'))
        AS cust_surr_id,
    order_id, customer_id,
    strftime(order_date, '%Y%m%d')::int AS order_date_id,
    strftime(ship_date, '%Y%m%d')::int AS ship_date_id,
    ship_mode, emp_id,
    md5(concat_ws('-', coalesce(country_region, '_null_'), coalesce(state, '_null_'),
        coalesce(city, '_null_'), coalesce(postal_code::text, '_null_'),
        coalesce(region, '_null_'))) AS location_surr_id,
    md5(concat_ws('-', coalesce(product_id, '_null_'), coalesce(category, '_null_'),
        coalesce(sub_category, '_null_'), coalesce(product_name, '_null_'))) AS prod_surr_id,
    sales, quantity, cost_percent, updated_at
FROM {{dedupe_orders}}
