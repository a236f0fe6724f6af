"""Readers and writers: landed export lines, price tables, forecast logs, run configs."""

from trendcast.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
