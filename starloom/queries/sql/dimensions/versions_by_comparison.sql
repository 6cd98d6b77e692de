-- From `extracts` (n, key, tracked, row), a version per unbroken series of runs with equal values.
SELECT row, opening.run_at AS valid_from,
    coalesce(closing.run_at, TIMESTAMP '2099-12-31') AS valid_to,
    (closing.run_at IS NULL)::int AS is_current
FROM (
    SELECT arg_min(row, n) AS row, min(n) AS first_n, max(n) AS last_n
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY key, tracked ORDER BY n) AS series
        FROM {{extracts}})
    GROUP BY key, tracked, series)
JOIN {{runs}} opening ON opening.n = first_n
LEFT JOIN {{runs}} closing ON closing.n = last_n + 1
