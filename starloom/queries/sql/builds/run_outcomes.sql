-- Each run with the size of the fact in `working`, its failed checks, and the last run that passed.
WITH audited AS (
    SELECT n, count(*) AS working_rows,
        len([filled FOR filled IN [count(order_id), count(order_date_id), count(ship_date_id),
            count(ship_mode), count(emp_id), count(sales), count(quantity), count(cost_percent),
            count(updated_at)] IF filled < count(*)])
        + (count(DISTINCT fct_primary_key) < count(*))::int
        + (count(DISTINCT order_id) < count(order_id))::int
        + coalesce(min(sales) <= 0, false)::int
        + coalesce(min(quantity) <= 0, false)::int AS failed
    FROM {{working}}
    GROUP BY n
)
SELECT n, run_at, full_refresh, coalesce(working_rows, 0) AS working_rows,
    coalesce(failed, 0)::int AS failed_checks,
    max(n) FILTER (coalesce(failed, 0) = 0) OVER (ORDER BY n) AS passed_n
FROM {{runs}} LEFT JOIN audited USING (n)
