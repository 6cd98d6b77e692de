-- Every value of `model`, as text beside its column's name.
SELECT column_name, value
FROM (SELECT COLUMNS(*)::text FROM {{model}})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
