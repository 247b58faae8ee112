"""Shared pytest fixtures and helpers live in conftest.py, compare.py and warehouse_builder.py."""
