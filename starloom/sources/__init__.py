"""Readers and writers for landing folders, raw feeds, warehouse tables and the SQL catalog."""
