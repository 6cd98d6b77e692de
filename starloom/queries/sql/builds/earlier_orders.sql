SELECT * FROM {{raw_orders}} WHERE loaded_at < (SELECT max(loaded_at) FROM {{raw_orders}})
