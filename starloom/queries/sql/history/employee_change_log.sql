WITH cells AS (
    FROM (
        SELECT emp_id, valid_from, first_name, last_name, level, state, age::text AS age,
            hire_date::text AS hire_date, job_title, status
        FROM {{employee_history_by_check}})
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (emp_id, valid_from))))
)
SELECT emp_id, valid_from AS changed_at, column_name, lag(new_value) OVER versions AS old_value,
    new_value
FROM cells
WINDOW versions AS (PARTITION BY emp_id, column_name ORDER BY valid_from)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
