"""Rankings, maps and JSON documents for the dashboard."""
