SELECT
    cust_surr_id NOT IN (SELECT cust_surr_id FROM {{customer_extract}}) AS no_customer,
    prod_surr_id NOT IN (SELECT prod_surr_id FROM {{product_extract}}) AS no_product,
    location_surr_id NOT IN (SELECT location_surr_id FROM {{dim_location}}) AS no_location,
    coalesce(agent NOT IN (SELECT emp_id FROM {{employee_extract}}), true) AS no_employee,
    coalesce(order_date_id NOT BETWEEN 20170101 AND 20201231, true) AS no_order_date,
    coalesce(ship_date_id NOT BETWEEN 20170101 AND 20201231, true) AS no_ship_date,
    count(*) AS fact_rows, coalesce(sum(sales), 0)::decimal(30, 2) AS total_sales
FROM {{fact_with_agent}}
GROUP BY 1, 2, 3, 4, 5, 6
