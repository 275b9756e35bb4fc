"""Declared schemas, table readers and writers."""

from quarry.sources.tables import load, load_distinct, SCHEMAS

__all__ = ["load", "load_distinct", "SCHEMAS"]
