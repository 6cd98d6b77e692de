WITH pairs AS (
    SELECT loaded_at AS newer, lag(loaded_at) OVER (ORDER BY loaded_at) AS older
    FROM {{raw_employees}} GROUP BY loaded_at QUALIFY older IS NOT NULL
), gains AS (
    SELECT newer, emp_id, name, surname, level, job_title, status,
        sum(if(loaded_at = newer, 1, -1)) AS gain
    FROM pairs JOIN {{raw_employees}} ON loaded_at IN (newer, older)
    GROUP BY ALL
)
SELECT newer AS loaded_at, * EXCLUDE (newer, gain), if(gain > 0, 'added', 'removed') AS side,
    abs(gain)::bigint AS row_count
FROM gains
WHERE gain <> 0
