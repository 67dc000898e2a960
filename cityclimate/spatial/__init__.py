"""Spatial analysis of neighbouring cities: faulty stations, comfort zones, pollution episodes and provinces."""
