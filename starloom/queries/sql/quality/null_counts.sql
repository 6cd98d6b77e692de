-- For every column of `model`, its null rows.
FROM (SELECT count(*) - count(COLUMNS(*)) FROM {{model}})
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
