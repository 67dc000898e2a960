"""Rollups of daily data by city and month, and of monthly data by year and by province."""
