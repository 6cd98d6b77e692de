-- The raw orders that `run`, a row of the enclosing statement, finds in the source.
SELECT *
FROM {{raw_orders}} sent
WHERE loaded_at <= run.run_at AND NOT EXISTS (
    FROM {{order_deletions}} gone WHERE gone.order_id = sent.order_id AND deleted_at <= run.run_at)
