WITH winners AS (
    SELECT DISTINCT ON (order_id) *
    FROM {{stg_orders}}
    WHERE order_id IS NOT NULL
    ORDER BY updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
SELECT * FROM {{fact_orders dedupe_orders=winners}}
