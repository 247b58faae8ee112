"""Readers and writers: warehouse tables, the raw admission extract and raw reference lists."""
