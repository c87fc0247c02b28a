"""Declared schemas, readers and writers for landed data and stored tables."""

from vitrine.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
