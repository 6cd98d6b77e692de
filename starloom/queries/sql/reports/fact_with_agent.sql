-- The fact with its emp_id read as a number, in `agent`.
SELECT *, if(regexp_full_match(emp_id, ' *[+-]?\d{1,18} *'),
    try_cast(emp_id AS bigint), NULL) AS agent
FROM {{fact_orders}}
