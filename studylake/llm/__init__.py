"""Operators that turn crawled pages and raw documents into training data for language models.

Spark handles all partitioning, shuffles and joins. Each task processes text as NumPy arrays in batches of a few
megabytes, so worker memory usage is independent of corpus size. Nothing else in the library imports this package.
"""
