"""Reusable DataFrame operators: joins, as-of snapshots, bands and ranges, checks, keys and defaults."""
