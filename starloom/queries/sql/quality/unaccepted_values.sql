SELECT check_name, found_value, count(*) AS row_count
FROM (
    SELECT 'staging_status' AS check_name, status AS found_value FROM {{stg_employees}}
    WHERE status NOT IN ('A', 'T', 'L/A', 'SB')
    UNION ALL
    SELECT 'mart_status', status FROM {{employee_extract}} WHERE status NOT IN ('A', 'T', 'L/A')
    UNION ALL
    SELECT 'location_region', region FROM {{dim_location}}
    WHERE region NOT IN ('East', 'West', 'Central', 'South'))
GROUP BY ALL
