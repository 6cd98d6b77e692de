WITH versions AS (
    SELECT DISTINCT ON (emp_id, updated_at) *
    FROM {{stg_employees}}
    WHERE emp_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY loaded_at, COLUMNS(*) DESC NULLS LAST
)
SELECT md5(concat_ws('-', emp_id, coalesce(first_name, '_null_'), coalesce(last_name, '_null_')))
        AS emp_surr_id,
    * EXCLUDE (updated_at, loaded_at), updated_at AS valid_from,
    lead(updated_at, 1, TIMESTAMP '2099-12-31') OVER timeline AS valid_to,
    (lead(updated_at) OVER timeline IS NULL)::int AS is_current, updated_at
FROM versions
WINDOW timeline AS (PARTITION BY emp_id ORDER BY updated_at)
