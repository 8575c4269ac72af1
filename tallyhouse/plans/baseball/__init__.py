"""Normalize a wide baseball game log into a database, validate it and compute historical stats."""
