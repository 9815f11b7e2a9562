"""Table readers and writers with declared schemas."""

from ledgerlake.sources.tables import SCHEMAS, read_table, read_table_stream

__all__ = ["SCHEMAS", "read_table", "read_table_stream"]
