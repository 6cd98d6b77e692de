SELECT * EXCLUDE (n) FROM {{fact_after_each_run}} WHERE n = (SELECT count(*) FROM {{build_runs}})
