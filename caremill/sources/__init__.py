"""Readers and writers for source tables, uploaded files, stored tables and SQL files."""
