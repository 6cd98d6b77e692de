WITH old AS (FROM {{fact_orders}}),
refreshed AS (FROM {{fact_orders raw_orders=apply_customer_renames}}), batch AS (
    SELECT refreshed.* FROM refreshed, (SELECT max(updated_at) AS mark FROM old)
    WHERE mark IS NULL OR updated_at >= mark
), states AS (
    SELECT 1 AS state, * FROM old
    UNION ALL SELECT 2, * FROM old ANTI JOIN batch USING (fct_primary_key)
    UNION ALL SELECT 2, * FROM batch
    UNION ALL SELECT 3, * FROM refreshed
)
SELECT customer_id,
    count(*) FILTER (state = 1) AS rows_before,
    count(*) FILTER (state = 2) AS rows_incremental,
    count(*) FILTER (state = 3) AS rows_refreshed,
    coalesce(sum(sales) FILTER (state = 1), 0)::decimal(30, 2) AS sales_before,
    coalesce(sum(sales) FILTER (state = 2), 0)::decimal(30, 2) AS sales_incremental,
    coalesce(sum(sales) FILTER (state = 3), 0)::decimal(30, 2) AS sales_refreshed
FROM (SELECT DISTINCT customer_id FROM {{customer_renames}})
LEFT JOIN states USING (customer_id)
GROUP BY customer_id
