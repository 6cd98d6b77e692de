-- The fact rows that each run `n` could load, with the key that they replace by.
SELECT n, fct_primary_key AS key, found AS row
FROM {{runs}} run, LATERAL {{fact_orders raw_orders=orders_of_run}} found
