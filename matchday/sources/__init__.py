"""Readers for landed tables, feeds, topics and delimited lookup files."""

from matchday.sources.tables import TABLE_SCHEMAS, read_table, read_table_stream

__all__ = ["TABLE_SCHEMAS", "read_table", "read_table_stream"]
