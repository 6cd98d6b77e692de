-- For every column of `model`, its distinct values that occur more than once.
SELECT column_name, count(value) AS failures
FROM (SELECT column_name FROM {{null_counts}})
LEFT JOIN (FROM {{cells}} GROUP BY ALL HAVING count(*) > 1) USING (column_name)
GROUP BY column_name
