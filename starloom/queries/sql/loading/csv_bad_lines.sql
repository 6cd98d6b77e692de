SELECT feed, file_name, arrived_at, line_no, reason, line_text
FROM {{delivered_lines}}
WHERE is_data AND reason IS NOT NULL
