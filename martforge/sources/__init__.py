"""Reading tables, parsing landed text files and publishing stored tables."""

from martforge.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
