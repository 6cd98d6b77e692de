WITH days AS (SELECT DATE '2017-01-01' + range::int AS date_day FROM range(1461))
SELECT *,
    (date_id % 10000 IN (101, 118, 531, 619, 704, 1111, 1225)
        OR [mth, wk_of_yr, day_of_wk] IN ([9, 35, 0], [9, 35, 1], [11, 48, 4]))::int
            AS holiday_flag,
    (SELECT max(run_at) FROM {{build_runs}}) AS refreshed_at
FROM {{calendar_parts}}
