"""Snapshot publishing and multi-table change plans."""
