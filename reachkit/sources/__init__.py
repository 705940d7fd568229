"""Declared schemas and readers for the tables, message streams and user-table exports."""

from reachkit.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
