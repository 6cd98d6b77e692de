"""Starloom turns raw order and employee feeds into a tested star schema on Spark."""
