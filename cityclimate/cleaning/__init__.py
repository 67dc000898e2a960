"""Cleaning of raw observations and lookups into daily rows, with checks for data loss."""
