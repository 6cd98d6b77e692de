SELECT recipe, md5(array_to_string([coalesce(part, '_null_') FOR part IN parts], '-'))
    AS surrogate_key,
    count(DISTINCT parts) AS combinations, count(*) AS row_count
FROM (
    SELECT unnest(['customer', 'product', 'location']) AS recipe,
        unnest([[customer_id, customer_name], [product_id, category, sub_category, product_name],
            [country_region, state, city, postal_code, region]]) AS parts
    FROM {{raw_orders}})
GROUP BY 1, 2 HAVING combinations > 1
