"""Typed reads and writes of the catalogue tables and the request log."""
