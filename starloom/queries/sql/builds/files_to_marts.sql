WITH loaded_orders AS MATERIALIZED (SELECT * EXCLUDE (file_name) FROM {{load_order_files}}),
loaded_staff AS MATERIALIZED (SELECT * EXCLUDE (file_name) FROM {{load_employee_files}})
SELECT *
FROM {{fact_orders_row_level_detail raw_orders=loaded_orders raw_employees=loaded_staff}}
WHERE (SELECT max(failures) FROM {{fact_audit raw_orders=loaded_orders}}) = 0
