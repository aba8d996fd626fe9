"""Deterministic, size-bounded sampling of labelled texts for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import Lookup

# Fixed overhead added to each row's text size, so that the byte budget also limits the row count.
_BYTES_PER_ROW = 256


def sample_per_label(
    examples: DataFrame, label_col: str, bytes_per_label: int
) -> DataFrame:
    """Return a deduplicated, stratified sample of ``text`` and ``label_col``, about ``bytes_per_label`` per label.

    Labels under the budget are kept in full. Sampling uses a hash of the text, so it is independent of ids and row
    order. ``rate`` is the sampling rate of the row's label. Each label keeps at least one text, flagged ``is_first``.
    """
    hashed = examples.select(
        "text",
        label_col,
        (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53).alias("draw"),
    )
    total_bytes = F.sum(F.octet_length("text") + _BYTES_PER_ROW)
    rate = F.least(F.lit(1.0), bytes_per_label / total_bytes)
    rates = hashed.groupBy(label_col).agg(
        rate.alias("rate"), F.min("draw").alias("first")
    )
    sample = (
        Lookup.of(rates)
        .join_to(hashed, [label_col], stored=hashed)
        .filter("draw <= greatest(rate, first)")
    )
    return sample.selectExpr(
        "text", label_col, "rate", "draw = first AS is_first"
    ).distinct()
