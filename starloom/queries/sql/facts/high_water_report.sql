WITH before AS MATERIALIZED (
    SELECT DISTINCT n + 1 AS n, fct_primary_key AS key, updated_at FROM {{fact_after_each_run}}
), judged AS (
    SELECT run_at, mark, row, before.key IS NOT NULL AS is_stored,
        coalesce(mark IS NULL OR row.updated_at >= mark, false) AS in_batch
    FROM {{runs}} run
    LEFT JOIN (SELECT n, max(updated_at) AS mark FROM before GROUP BY n) USING (n)
    LEFT JOIN {{candidates_by_fact_key}} candidate USING (n)
    LEFT JOIN before ON before.n = run.n AND before.key = candidate.key
)
SELECT run_at, mark,
    count(row) FILTER (in_batch) AS batch_rows,
    count(row) FILTER (row.updated_at = mark) AS boundary_rows,
    count(row) FILTER (in_batch AND is_stored) AS matched_rows,
    count(row) FILTER (in_batch AND NOT is_stored) AS inserted_rows,
    count(row) FILTER (NOT in_batch AND NOT is_stored) AS missed_rows,
    coalesce(sum(row.sales) FILTER (NOT in_batch AND NOT is_stored), 0)::decimal(30, 2)
        AS missed_sales
FROM judged
GROUP BY run_at, mark
