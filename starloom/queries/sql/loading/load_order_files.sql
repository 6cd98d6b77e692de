SELECT line.*
FROM {{good_order_lines}} line
JOIN {{file_load_ledger}} entry ON entry.file_name = line.file_name AND arrived_at = loaded_at
WHERE feed = 'orders' AND status = 'loaded'
