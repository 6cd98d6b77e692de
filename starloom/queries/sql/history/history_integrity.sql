WITH versions AS (
    SELECT 'customers' AS snapshot, [customer_id] AS key, valid_from, valid_to, is_current
    FROM {{dim_customers_history}}
    UNION ALL
    SELECT 'products', [product_id, product_name], valid_from, valid_to, is_current
    FROM {{dim_products_history}}
    UNION ALL
    SELECT 'employees', [emp_id::text], valid_from, valid_to, is_current
    FROM {{dim_employees_history}}
), compared AS (
    SELECT *, sum(is_current) OVER (PARTITION BY snapshot, key) AS open_versions,
        lag(valid_to) OVER (PARTITION BY snapshot, key ORDER BY valid_from, is_current, valid_to)
            AS previous_end
    FROM versions
)
SELECT snapshot, count(DISTINCT key) AS key_count, count(key) AS version_count,
    count(DISTINCT key) FILTER (open_versions = 0) AS closed_keys,
    count(DISTINCT key) FILTER (open_versions > 1) AS multi_open_keys,
    count(*) FILTER (valid_to <= valid_from) AS empty_versions,
    count(*) FILTER (valid_from > previous_end) AS gap_count,
    count(*) FILTER (valid_from < previous_end) AS overlap_count
FROM (SELECT unnest(['customers', 'products', 'employees']) AS snapshot)
LEFT JOIN compared USING (snapshot)
GROUP BY snapshot
