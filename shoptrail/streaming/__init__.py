"""Structured Streaming jobs that keep result tables up to date, even with arbitrarily late data."""
