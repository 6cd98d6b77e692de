WITH old AS MATERIALIZED (FROM {{fact_orders_incremental}}),
new AS MATERIALIZED (FROM {{last_candidates}})
SELECT 'added' AS change_type, * FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT 'removed', * FROM (FROM old EXCEPT FROM new)
