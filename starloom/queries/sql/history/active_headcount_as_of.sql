SELECT moment::date AS as_of, level, count(*) AS employees,
    count(*) FILTER (status = 'A') AS active_employees
FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2021-01-01', INTERVAL 3 MONTHS) AS t(moment)
JOIN {{dim_employees_history}} ON valid_from <= moment AND moment < valid_to
GROUP BY 1, 2
