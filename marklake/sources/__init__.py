"""Readers for the register: typed Parquet tables, delimited extracts and landed archives."""

from marklake.sources.tables import Register, read_table

__all__ = ["Register", "read_table"]
