"""Datasets for the six city profile charts."""
