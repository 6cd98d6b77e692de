-- The failures of the checks that gate the fact's publication.
WITH model AS MATERIALIZED (FROM {{fact_orders}})
SELECT 'not_null' AS check_name, * FROM {{null_counts}} WHERE column_name <> 'customer_id'
UNION ALL
SELECT 'unique', * FROM {{repeat_counts}} WHERE column_name IN ('fct_primary_key', 'order_id')
UNION ALL
SELECT 'positive_value', 'sales', count(*) FROM model WHERE sales <= 0
UNION ALL
SELECT 'positive_value', 'quantity', count(*) FROM model WHERE quantity <= 0
