-- The schedule, numbered from 1.
SELECT *, row_number() OVER (ORDER BY run_at) AS n FROM {{build_runs}}
