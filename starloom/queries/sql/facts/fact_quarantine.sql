SELECT * EXCLUDE (labels), array_to_string(labels, ',') AS failed_checks
FROM {{fact_failures}}
WHERE len(labels) > 0
