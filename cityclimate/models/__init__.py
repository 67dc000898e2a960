"""Fitted models: climate zones, trends, forecasts and scores. ``days`` has one row per city and date."""
