SELECT * FROM {{stg_employees}} WHERE loaded_at = (SELECT max(loaded_at) FROM {{raw_employees}})
