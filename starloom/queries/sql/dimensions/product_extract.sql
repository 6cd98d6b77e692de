SELECT DISTINCT ON (product_id, product_name)
    md5(concat_ws('-', product_id, coalesce(category, '_null_'), coalesce(sub_category, '_null_'),
        product_name)) AS prod_surr_id,
    *
FROM {{stg_products}}
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST
