"""Readers and writers for the archive's tables."""

from headway.sources.tables import read_table, TABLES

__all__ = ["read_table", "TABLES"]
