"""Readers: project tables, the message topic and the observation archive."""

from stratus.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
