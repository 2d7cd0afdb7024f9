"""Readers and writers: market tables, vendor files and relational databases."""

from tidemark.sources.tables import SCHEMAS, MarketTables, read_table

__all__ = ["SCHEMAS", "MarketTables", "read_table"]
