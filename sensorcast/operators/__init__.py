"""Relational building blocks: latest-row resolution, skew-safe joins, series windows, forests."""
