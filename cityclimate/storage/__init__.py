"""Storage for stage tables, CSV exports, JSON documents and scratch data."""
