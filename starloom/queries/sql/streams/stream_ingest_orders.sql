SELECT *
FROM {{good_order_lines}} line
WHERE loaded_at = (SELECT min(arrived_at)
    FROM {{order_file_lines}} WHERE file_name = line.file_name)
