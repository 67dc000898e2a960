"""Generic distributed operators with no weather-specific logic."""
