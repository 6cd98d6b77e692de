-- The stored fact after each run `n`, made from the one before. A row without values keeps the
-- recursion going while the fact is empty.
WITH RECURSIVE schedule AS MATERIALIZED (FROM {{incremental_runs}}),
candidates AS MATERIALIZED (FROM {{candidates_by_fact_key}}), stored AS (
    SELECT 0::bigint AS n, NULL::text AS key,
        (SELECT any_value(row) FROM candidates WHERE false) AS row
    UNION ALL (
        WITH kept AS (
            SELECT schedule.n, key, row
            FROM stored JOIN schedule ON schedule.n = stored.n + 1
            WHERE key IS NULL OR NOT full_refresh
        ), batch AS (
            SELECT candidates.*
            FROM candidates
            JOIN (SELECT n, max(row.updated_at) AS mark FROM kept GROUP BY n) USING (n)
            WHERE mark IS NULL OR row.updated_at >= mark
        )
        SELECT * FROM kept ANTI JOIN batch USING (key)
        UNION ALL
        SELECT * FROM batch
    )
)
SELECT n, row.* FROM stored WHERE key IS NOT NULL
