"""Parse text lines into typed columns using a declared schema. Malformed lines are flagged and never fail a job.

Each parser extracts only the requested ``columns``, because Spark can't prune fields from a parse expression shared
by several columns. Names not declared in the schema are passed through from the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from studylake.sources.schemas import Schema

IS_RECORD = "is_record"
_JSON_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
    "maxStringLen": 2**31 - 1,
    "maxNumLen": 2**31 - 1,
    "columnNameOfCorruptRecord": "_unparsed",
}
# Nearly every record has this key, so extracting it is a cheap way to check that a line is well-formed.
_COMMON_KEY = "dn"


def from_json_sql(text: str, data_type: str) -> str:
    """Return SQL that parses a JSON column as the given type, with the same options as :func:`parse_json`."""
    options = ", ".join(f"'{name}', '{value}'" for name, value in _JSON_OPTIONS.items())
    return f"from_json({text}, '{data_type}', map({options}))"


def _avoid_double_rounding(
    raw_expr: str, text: str, key: str, data_type: DecimalType
) -> str:
    """Return SQL for a key's raw value, reparsed as a decimal if it is a rounding tie at the scale of ``data_type``.

    Unquoted numbers are first parsed as doubles, which can round them to the midpoint from either side.
    """
    tie_pattern = rf"^-?\d+\.(\d{{{data_type.scale}}}5|\d+E-\d)\z"
    exact_expr = from_json_sql(text, f"`{key}` {data_type.simpleString()}")
    return f"CASE WHEN {raw_expr} RLIKE r'{tie_pattern}' THEN string({exact_expr}.`{key}`) ELSE {raw_expr} END"


def parse_json(
    lines: DataFrame, text: str, schema: Schema, columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from every line, valid or not, and add ``is_record``: whether it is a single JSON object.

    ``json_tuple`` is the fastest parser, but it returns nulls for malformed lines, empty records and records with
    oversized values alike. Only those lines fall back to ``from_json``.
    """
    keys = list(
        dict.fromkeys(
            key for name in columns if name in schema for key in schema[name].keys
        )
    ) or [_COMMON_KEY]
    aliases = ", ".join(f"_found_{key}" for key in keys)
    extracted_df = lines.selectExpr(
        "*", f"json_tuple({text}, {', '.join(map(repr, keys))}) AS ({aliases})"
    )
    fallback = from_json_sql(
        text, ", ".join(f"`{key}` string" for key in (*keys, "_unparsed"))
    )
    parsed_df = extracted_df.selectExpr(
        "*", f"CASE WHEN coalesce({aliases}) IS NULL THEN {fallback} END AS _record"
    )
    raw_exprs = {key: f"coalesce(_found_{key}, _record.`{key}`)" for key in keys}
    for field in (
        schema[name]
        for name in dict.fromkeys(columns)
        if name in schema and schema[name].rounded_to
    ):
        raw_exprs |= {
            key: _avoid_double_rounding(raw_exprs[key], text, key, field.rounded_to)
            for key in field.keys
        }
    is_record_expr = f"coalesce({aliases}) IS NOT NULL OR (_record IS NOT NULL AND _record._unparsed IS NULL)"
    return _to_typed_columns(parsed_df, raw_exprs, is_record_expr, schema, columns)


def parse_valid_json(
    lines: DataFrame, text: str, schema: Schema, columns: Sequence[str]
) -> DataFrame:
    """Parse lines with :func:`parse_json` and drop the malformed ones."""
    return parse_json(lines, text, schema, columns).filter(IS_RECORD).drop(IS_RECORD)


def parse_tabs(
    lines: DataFrame, text: str, schema: Schema, columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from every line and add ``is_record``: whether it has one tab-separated field per schema key.

    Fields are expected in the order their keys first appear in the schema. Trailing empty fields are ignored.
    """
    keys = list(dict.fromkeys(key for field in schema.values() for key in field.keys))
    split_df = lines.selectExpr(
        "*", rf"split(trim(TRAILING '\t' FROM {text}), '\t') AS _fields"
    )
    raw_exprs = {key: f"get(_fields, {position})" for position, key in enumerate(keys)}
    return _to_typed_columns(
        split_df, raw_exprs, f"array_size(_fields) <=> {len(keys)}", schema, columns
    )


def _to_typed_columns(
    lines: DataFrame,
    raw_exprs: Mapping[str, str],
    is_record_expr: str,
    schema: Schema,
    columns: Sequence[str],
) -> DataFrame:
    """Build the typed ``columns`` from ``raw_exprs``, which maps each key to the SQL expression for its raw value."""
    raw_df = lines.selectExpr(
        "*", *[f"{expr} AS _text_{key}" for key, expr in raw_exprs.items()]
    )
    fields = {name: schema[name] for name in columns if name in schema}
    cols = [
        field.read(*[f"_text_{key}" for key in field.keys]) for field in fields.values()
    ]
    # Exploding a single-element array stops Spark from duplicating the conversions in every downstream filter.
    typed_df = raw_df.select(
        "*",
        F.inline(F.array(F.struct(*cols, F.expr(is_record_expr)))).alias(
            *fields, IS_RECORD
        ),
    )
    return typed_df.selectExpr(
        *[f"`{name}`" for name in dict.fromkeys(columns)], IS_RECORD
    )
