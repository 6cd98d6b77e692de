-- The schedule without its full refreshes.
SELECT * REPLACE (false AS full_refresh) FROM {{runs}}
