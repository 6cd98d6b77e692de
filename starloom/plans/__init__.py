"""Retail data mart models, implemented as DataFrame transformations."""
