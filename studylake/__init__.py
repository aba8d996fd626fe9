"""PySpark batch warehouse and streaming jobs for an online learning platform."""

__version__ = "0.1.0"
