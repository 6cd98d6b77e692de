SELECT * FROM {{fact_orders_incremental candidates_by_fact_key=candidates_by_order}}
