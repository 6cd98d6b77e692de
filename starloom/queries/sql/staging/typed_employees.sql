-- Each raw staff row as `raw`, and as `typed` with null in place of every unreadable value.
SELECT raw, struct_pack(
    emp_id := if(regexp_full_match(emp_id, ' *[+-]?\d{1,18} *'), try_cast(emp_id AS bigint), NULL),
    age := if(regexp_full_match(age, ' *[+-]?\d{1,18} *'), try_cast(age AS bigint), NULL),
    hire_date := if(regexp_full_match(hire_date, ' *\d{4}-\d\d-\d\d *')
        AND hire_date NOT LIKE '%0000-%',
        try_cast(hire_date AS date), NULL)) AS typed
FROM {{raw_employees}} raw
