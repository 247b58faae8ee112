"""Structured Streaming jobs over an arriving admission extract."""
