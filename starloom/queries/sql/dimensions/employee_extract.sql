SELECT DISTINCT ON (emp_id)
    md5(concat_ws('-', emp_id, coalesce(first_name, '_null_'), coalesce(last_name, '_null_')))
        AS emp_surr_id,
    * EXCLUDE (loaded_at)
FROM {{newest_staff}}
WHERE emp_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
