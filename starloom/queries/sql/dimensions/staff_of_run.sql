-- The raw staff rows that `run`, a row of the enclosing statement, finds in the source.
SELECT * FROM {{raw_employees}} WHERE loaded_at <= run.run_at
