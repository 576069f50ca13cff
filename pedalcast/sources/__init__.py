"""Declared schemas, table readers, feed parsers, writers and model storage."""
