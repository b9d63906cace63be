"""Structured Streaming operators: live bins and forecasts, and switch tables kept up to date."""
