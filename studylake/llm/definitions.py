"""Reference implementations of the corpus queries in plain DuckDB SQL, to the extent SQL can express them."""

from __future__ import annotations

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Read the query in ``sql/<name>.sql``. ``unigram_scores`` requires a ``crc32`` function, which DuckDB lacks."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
