"""Sources and sinks: Parquet input tables, typed CSV, JSON Lines, text lines."""

from tessera.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
