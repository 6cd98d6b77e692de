WITH audits AS (
    SELECT 1 AS turn, 'earlier' AS candidate, *,
        (SELECT count(*) FROM {{fact_orders raw_orders=earlier_orders}}) AS own_rows
    FROM {{fact_audit raw_orders=earlier_orders}}
    UNION ALL
    SELECT 2, 'all', *, (SELECT count(*) FROM {{fact_orders}}) FROM {{fact_audit}}
), judged AS (
    SELECT *, max(failures) OVER (PARTITION BY turn) = 0 AS published FROM audits
)
SELECT candidate, check_name, column_name, failures, published,
    coalesce(arg_max(own_rows, turn) FILTER (published) OVER (ORDER BY turn), 0) AS mart_rows
FROM judged
