SELECT f.order_id, c.customer_id, c.customer_name, l.country_region, l.region, l.state, l.city,
    l.postal_code, placed.yr, placed.mth, placed.date_day AS order_date,
    shipped.date_day AS ship_date, placed.day_name, placed.quarter_of_yr,
    placed.weekend_flag AS order_placed_on_weekend, placed.holiday_flag AS order_placed_on_holiday,
    ship_mode, agent AS emp_id, first_name, last_name, job_title,
    product_name, category, sub_category, sales, quantity, cost_percent, f.updated_at
FROM {{fact_with_agent}} f, {{customer_extract}} c, {{product_extract}} p, {{dim_location}} l,
    {{employee_extract}} e, {{dim_date}} placed, {{dim_date}} shipped
WHERE f.cust_surr_id = c.cust_surr_id AND f.prod_surr_id = p.prod_surr_id
    AND f.location_surr_id = l.location_surr_id AND agent = e.emp_id
    AND order_date_id = placed.date_id AND ship_date_id = shipped.date_id
