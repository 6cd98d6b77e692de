WITH extracts AS (
    SELECT n, emp_id AS key, found AS row,
        [first_name, last_name, level, state, age::text, hire_date::text, job_title, status]
            AS tracked
    FROM {{runs}} run, LATERAL {{employee_extract raw_employees=staff_of_run}} found
)
SELECT row.* EXCLUDE (updated_at), valid_from, valid_to, is_current, row.updated_at
FROM {{versions_by_comparison}}
