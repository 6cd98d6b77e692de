WITH schedule AS (FROM {{runs}}), compared AS (
    SELECT 'customers' AS snapshot, [customer_id] AS key, valid_from, valid_to, is_current
    FROM {{dim_customers_history}}
    UNION ALL
    SELECT 'products', [product_id, product_name], valid_from, valid_to, is_current
    FROM {{dim_products_history}}
), open_after AS MATERIALIZED (
    SELECT snapshot, key, n, valid_from = run_at AS is_new
    FROM compared JOIN schedule ON valid_from <= run_at AND (run_at < valid_to OR is_current = 1)
    UNION ALL
    SELECT 'employees', [row.emp_id::text], n, opened_in = n
    FROM {{employee_snapshots}} WHERE valid_to IS NULL
), steps AS (
    SELECT snapshot, n, is_new, was_open
    FROM open_after
    FULL JOIN (SELECT snapshot, key, n + 1 AS n, true AS was_open FROM open_after)
        USING (snapshot, key, n)
)
SELECT run_at, snapshot,
    count(*) FILTER (is_new AND was_open IS NULL) AS opened_keys,
    count(*) FILTER (is_new AND was_open) AS changed_keys,
    count(*) FILTER (NOT is_new) AS unchanged_keys,
    count(*) FILTER (is_new IS NULL AND was_open) AS closed_keys,
    (sum(count(*) FILTER (is_new)) OVER (PARTITION BY snapshot ORDER BY run_at))::bigint
        AS total_versions
FROM (SELECT *, unnest(['customers', 'products', 'employees']) AS snapshot FROM schedule)
LEFT JOIN steps USING (snapshot, n)
GROUP BY run_at, snapshot
