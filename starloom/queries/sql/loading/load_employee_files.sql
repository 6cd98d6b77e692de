SELECT fields[1] AS emp_id, fields[2] AS name, fields[3] AS surname, fields[4] AS level,
    fields[5] AS state, fields[6] AS age, fields[7] AS hire_date, fields[8] AS job_title,
    fields[9] AS status, try_cast(fields[10] AS timestamp) AS updated_at,
    arrived_at AS loaded_at, file_name
FROM {{delivered_lines}} line
JOIN {{file_load_ledger}} entry USING (feed, file_name, arrived_at)
WHERE feed = 'employees' AND entry.status = 'loaded' AND is_data
