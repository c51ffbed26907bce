"""Readers, writers and validation for the session tables."""

from uptake.sources.tables import load_sessions, read_table, require_unique_ids

__all__ = ["load_sessions", "read_table", "require_unique_ids"]
