"""Readers for the action log, dimension tables, task parameters and ad clicks."""

from mallpulse.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
