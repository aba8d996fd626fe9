"""Data sources: daily JSON Lines logs, message topics and the IP region lookup table."""
