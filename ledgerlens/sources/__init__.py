"""Input tables: declared schemas and readers."""

from ledgerlens.sources.tables import SCHEMAS, read_csv, read_table

__all__ = ["SCHEMAS", "read_table", "read_csv"]
