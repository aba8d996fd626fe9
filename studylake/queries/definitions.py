"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The files in ``sql`` are written for clarity and share no logic with the Spark code, so tests can compare the two.
In these templates, ``{name}`` expands to another file's query, ``{records: log}`` to the JSON records of a log or
topic, and ``{int: a b}`` and similar placeholders to typed fields of a record.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INTEGER_SQL = "try_cast(regexp_extract({raw}, '^-?[0-9]+$') AS BIGINT)"
_DECIMAL_SQL = r"regexp_extract({raw}, '^-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?$')"
_FIELD_TYPES = {
    "text": "{raw}",
    "label": "nullif({raw}, '')",
    "int": f"coalesce({_INTEGER_SQL}, 0)",
    "optional_int": _INTEGER_SQL,
    "money": f"try_cast({_DECIMAL_SQL} AS DECIMAL(10,4))",
    "score": f"try_cast({_DECIMAL_SQL} AS DECIMAL(4,1))",
    "time": r"try_strptime(regexp_extract({raw}, '^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')",
}


def list_sql_definitions() -> set[str]:
    """Return the names of the available SQL definitions."""
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def sql_definition(name: str) -> str:
    """Load the named SQL template and expand its placeholders into a self-contained statement."""
    return re.sub(
        r"\{(\w+)(?::([^}]*))?\}",
        _expand_placeholder,
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"),
    )


def _expand_placeholder(placeholder: re.Match) -> str:
    kind, names = placeholder.groups()
    if names is None:
        return f"(\n{sql_definition(kind)})"
    if kind == "records":
        return _records_sql(names.strip())
    return ", ".join(
        _FIELD_TYPES[kind].format(raw=f"(line ->> '{name}')") + f' AS "{name}"'
        for name in names.split()
    )


def _records_sql(source: str) -> str:
    raw_col = "payload" if source.endswith("_topic") else "raw_line"
    table = (
        source
        if source.endswith(("_topic", "_log"))
        else f"catalog_log WHERE log_name = '{source}'"
    )
    line_sql = f"CASE WHEN json_valid({raw_col}) THEN CASE WHEN json_type({raw_col}) = 'OBJECT' THEN {raw_col} END END"
    return f"(FROM (SELECT *, {line_sql} AS line FROM {table}) WHERE line IS NOT NULL)"
