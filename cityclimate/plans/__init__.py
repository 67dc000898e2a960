"""Batch pipeline stages that write the daily, monthly, yearly and province tables and both reports."""
