-- The fact that a full refresh at the last run builds.
SELECT row.* FROM {{candidates_by_fact_key}} WHERE n = (SELECT count(*) FROM {{build_runs}})
