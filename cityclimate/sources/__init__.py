"""Readers for archive tables, station files and lookup files."""
