"""Table schemas, readers and writers."""

from shelfwise.sources.tables import Sources, read_table

__all__ = ["Sources", "read_table"]
