-- The employee snapshot after each run `n`, made from the one before. A row without values keeps
-- the recursion going while the snapshot is empty.
WITH RECURSIVE schedule AS MATERIALIZED (FROM {{runs}}), extracts AS MATERIALIZED (
    SELECT n, struct_update(found, updated_at := coalesce(found.updated_at, run_at)) AS row
    FROM schedule run, LATERAL {{employee_extract raw_employees=staff_of_run}} found
), snapshot AS (
    SELECT 0::bigint AS n, (SELECT any_value(row) FROM extracts WHERE false) AS row,
        NULL::timestamp AS valid_from, NULL::timestamp AS valid_to, NULL::bigint AS opened_in
    UNION ALL (
        SELECT schedule.n, old.row, valid_from,
            CASE
                WHEN old.row IS NULL OR valid_to IS NOT NULL THEN valid_to
                WHEN new.row IS NULL THEN greatest(run_at, valid_from)
                WHEN new.row.updated_at > old.row.updated_at
                    THEN greatest(new.row.updated_at, valid_from)
            END,
            opened_in
        FROM snapshot old
        JOIN schedule ON schedule.n = old.n + 1
        LEFT JOIN extracts new ON new.n = schedule.n AND new.row.emp_id = old.row.emp_id
        UNION ALL
        SELECT n, row, greatest(row.updated_at, floor), NULL, n
        FROM extracts
        LEFT JOIN (
            SELECT row.emp_id, max(coalesce(valid_to, valid_from)) AS floor,
                max(row.updated_at) FILTER (valid_to IS NULL) AS open_stamp
            FROM snapshot GROUP BY ALL) old ON old.emp_id = row.emp_id
        WHERE n = (SELECT max(n) + 1 FROM snapshot)
            AND (open_stamp IS NULL OR row.updated_at > open_stamp)
    )
)
SELECT * FROM snapshot WHERE row IS NOT NULL
