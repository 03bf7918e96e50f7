"""Readers for the raw inputs: tables of lines and messages, and message streams."""

from scoreline.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
