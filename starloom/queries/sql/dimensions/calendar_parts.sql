-- The columns that all calendars share, for the dates in `days`.
SELECT strftime(date_day, '%Y%m%d')::int AS date_id, date_day, year(date_day)::int AS yr,
    quarter(date_day)::int AS quarter_of_yr, month(date_day)::int AS mth,
    week(date_day)::int AS wk_of_yr, (isodow(date_day) % 7)::int AS day_of_wk,
    lower(dayname(date_day)) AS day_name, (isodow(date_day) > 5)::int AS weekend_flag
FROM {{days}}
