-- Each fact row with the sorted labels of the checks that it fails.
SELECT fact.*, list_sort([label FOR label IN [
    if(order_id IS NULL, 'not_null:order_id', NULL),
    if(order_date_id IS NULL, 'not_null:order_date_id', NULL),
    if(ship_date_id IS NULL, 'not_null:ship_date_id', NULL),
    if(ship_mode IS NULL, 'not_null:ship_mode', NULL),
    if(emp_id IS NULL, 'not_null:emp_id', NULL),
    if(sales IS NULL, 'not_null:sales', NULL),
    if(quantity IS NULL, 'not_null:quantity', NULL),
    if(cost_percent IS NULL, 'not_null:cost_percent', NULL),
    if(updated_at IS NULL, 'not_null:updated_at', NULL),
    if(count(*) OVER (PARTITION BY fct_primary_key) > 1, 'unique:fct_primary_key', NULL),
    if(count(order_id) OVER (PARTITION BY order_id) > 1, 'unique:order_id', NULL),
    if(sales <= 0, 'positive_value:sales', NULL),
    if(quantity <= 0, 'positive_value:quantity', NULL)] IF label IS NOT NULL]) AS labels
FROM {{fact_orders}} fact
