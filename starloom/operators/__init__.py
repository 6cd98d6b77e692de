"""Reusable DataFrame operators, independent of orders, customers or any other data model."""
