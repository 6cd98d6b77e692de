SELECT * FROM {{detail_with_ship_date stg_orders=stg_orders_text_postal}}
