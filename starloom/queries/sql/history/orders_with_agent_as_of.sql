WITH orders AS (
    SELECT *, make_date(order_date_id // 10000, order_date_id // 100 % 100, order_date_id % 100)
        AS order_date
    FROM {{fact_with_agent}}
)
SELECT fct_primary_key, order_id, order_date, sales, agent AS emp_id,
    last_name, level, job_title, status, valid_from
FROM orders
LEFT JOIN {{dim_employees_history}} version
    ON version.emp_id = agent AND valid_from <= order_date AND order_date < valid_to
