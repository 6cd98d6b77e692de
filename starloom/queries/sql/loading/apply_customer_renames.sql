WITH winners AS (
    SELECT DISTINCT ON (customer_id) *
    FROM {{customer_renames}}
    ORDER BY changed_at DESC, rename_id DESC
)
SELECT raw.* REPLACE (
    if(rename_id IS NULL, customer_name, new_name) AS customer_name,
    if(rename_id IS NULL, updated_at, changed_at) AS updated_at)
FROM {{raw_orders}} raw
LEFT JOIN winners ON winners.customer_id = raw.customer_id
