WITH RECURSIVE products AS MATERIALIZED (SELECT product_id, product_name FROM {{product_extract}}),
reach AS (
    SELECT product_id, product_id AS other FROM products
    UNION
    SELECT reach.product_id, far.product_id
    FROM reach JOIN products near ON near.product_id = other JOIN products far USING (product_name)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM products
JOIN (SELECT product_id, min(other) AS group_id FROM reach GROUP BY 1) USING (product_id)
