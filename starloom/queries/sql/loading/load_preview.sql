SELECT row_number() OVER (PARTITION BY loaded_at ORDER BY raw)::int AS preview_no, *
FROM {{raw_orders}} raw
QUALIFY preview_no <= 20
