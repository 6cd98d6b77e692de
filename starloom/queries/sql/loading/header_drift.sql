WITH headers AS (
    SELECT feed, file_name, arrived_at,
        [nullif(translate(trim(field, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '') FOR field IN fields] AS found,
        CASE feed
            WHEN 'orders' THEN ['row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode',
                'customer_id', 'customer_name', 'sales_agent_id', 'country_region', 'city', 'state',
                'postal_code', 'region', 'product_id', 'category', 'sub_category', 'product_name',
                'sales', 'quantity', 'cost_percent', 'updated_at']
            ELSE ['emp_id', 'name', 'surname', 'level', 'state', 'age', 'hire_date', 'job_title',
                'status', 'updated_at']
        END AS expected
    FROM {{delivered_lines}}
    WHERE is_header
)
SELECT feed, file_name, arrived_at, n::int AS field_no,
    expected[n] AS expected_name, found[n] AS found_name
FROM (SELECT *, unnest(generate_series(1, greatest(len(found), len(expected)))) AS n FROM headers)
WHERE expected[n] IS DISTINCT FROM found[n]
