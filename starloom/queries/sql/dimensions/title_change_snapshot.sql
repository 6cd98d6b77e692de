WITH history AS MATERIALIZED (FROM {{dim_employees_history}}), clock AS (
    SELECT greatest((SELECT max(changed_at) FROM {{title_changes}}), max(run_at)) AS run_at
    FROM {{build_runs}}
), winners AS (
    SELECT DISTINCT ON (emp_id) * FROM {{title_changes}} ORDER BY changed_at DESC, change_id DESC
), corrected AS (
    SELECT staff.* REPLACE (
        if(change_id IS NULL, job_title, new_title) AS job_title,
        if(change_id IS NULL, updated_at, changed_at) AS updated_at)
    FROM {{raw_employees}} staff
    LEFT JOIN winners ON winners.emp_id = staff.emp_id
), new AS (
    SELECT found.* REPLACE (coalesce(updated_at, run_at) AS updated_at)
    FROM {{employee_extract raw_employees=corrected}} found, clock
), ending AS (
    SELECT old.*, CASE
        WHEN is_current = 0 THEN NULL
        WHEN new.emp_id IS NULL THEN greatest((FROM clock), valid_from)
        WHEN new.updated_at > old.updated_at THEN greatest(new.updated_at, valid_from)
    END AS closes_at
    FROM history old
    LEFT JOIN new ON new.emp_id = old.emp_id
)
SELECT * EXCLUDE (closes_at) REPLACE (
    coalesce(closes_at, valid_to) AS valid_to, if(closes_at IS NULL, is_current, 0) AS is_current)
FROM ending
UNION ALL BY NAME
SELECT *, TIMESTAMP '2099-12-31' AS valid_to, 1 AS is_current,
    greatest(updated_at, (SELECT max(coalesce(closes_at, valid_to)) FROM ending
        WHERE ending.emp_id = new.emp_id)) AS valid_from
FROM new
WHERE emp_id NOT IN (SELECT emp_id FROM ending WHERE is_current = 1 AND closes_at IS NULL)
