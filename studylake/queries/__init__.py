"""Query entry points: each function takes a SparkSession and an input folder and returns a DataFrame.

Intended for notebooks and ad hoc runs. Job output goes to a temporary warehouse or consumer group in the shared
checkpoint directory; use :mod:`studylake.jobs`, :mod:`studylake.streaming` or the CLI to persist it.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from studylake.queries import logs, models, quiz, sales, streams, traffic, video


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    return {
        name: query
        for module in (logs, quiz, sales, traffic, video, streams, models)
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
