"""Readers of the raw feeds, cleaning into keyed tables, and table writers."""
