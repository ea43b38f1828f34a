"""Readers with declared schemas and writers for the job outputs."""

from quarry.sources.tables import SchemaMismatch, read_declared, read_table, table_path

__all__ = ["SchemaMismatch", "read_declared", "read_table", "table_path"]
