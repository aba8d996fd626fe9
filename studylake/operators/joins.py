"""Joins whose cost doesn't depend on key skew in the large side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from studylake.operators.frequent import MIN_SUPPORTED_SHARE, frequent_values
from studylake.session import run_concurrently, task_slots
from studylake.storage.scratch import materialize, materialize_with_metric

BROADCAST_SETTING = "spark.studylake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
_SALTS_PER_SLOT = 8

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]
"""A join strategy, called with the fact table, the other side, the join keys and the join type."""


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed row size as 8 bytes per field plus the content of variable-length fields."""
    sizes = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            sizes.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(sizes))


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized once, with its estimated size.

    It is broadcast if its uncompressed size is at most ``spark.studylake.broadcastBytes``, which avoids shuffling
    the large side. Above that threshold, a salted shuffle join is used.
    """

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        return cls(
            *materialize_with_metric(rows, F.sum(_estimate_row_bytes(rows.schema)))
        )

    @classmethod
    def of_stored(cls, rows: DataFrame) -> Lookup:
        """Create a lookup from rows read directly from a table, skipping the redundant materialization."""
        return cls(
            rows, rows.agg(F.sum(_estimate_row_bytes(rows.schema))).first()[0] or 0
        )

    @classmethod
    def of_each(cls, *dfs: DataFrame) -> list[Lookup]:
        """Build several lookups concurrently."""
        return run_concurrently(
            dfs[0].sparkSession, [partial(cls.of, df) for df in dfs]
        )

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= int(
            self.rows.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def select(self, *columns: str, **aliases: str) -> Lookup:
        """Select ``columns`` and ``aliases`` (``name=expression``). The size estimate is kept as an upper bound."""
        select_exprs = [
            *columns,
            *(f"{expr} AS {alias}" for alias, expr in aliases.items()),
        ]
        return Lookup(self.rows.selectExpr(*select_exprs), self.size_bytes)

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        also: Column | None = None,
        *,
        stored: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` with the lookup using the join keys ``on`` and the optional extra condition ``also``.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A salted join scans for hot keys first, so
        ``facts`` is materialized unless ``stored`` provides the table that its rows and keys come from.
        """
        if self.is_small:
            return plain_join(facts, F.broadcast(self.rows), on, how, also)
        if stored is None and not facts.isStreaming:
            facts = materialize(facts)
        return salted_join(facts, self.rows, on, how, also, stored=stored)


def plain_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join using the strategy Spark chooses. The join keys appear once, with the values from ``facts``."""
    if also is None:
        return facts.join(other, list(on), how)
    key_aliases = {key: f"_other_{key}" for key in on}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return facts.join(
        other.withColumnsRenamed(key_aliases), [*key_conditions, also], how
    ).drop(*key_aliases.values())


def lookup_join(
    facts: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a single-use :class:`Lookup`."""
    return Lookup.of(other).join_to(facts, on, how)


def _find_hot_key_shares(rows: DataFrame, key: Column) -> dict:
    min_share = max(
        1 / (_SALTS_PER_SLOT * task_slots(rows.sparkSession)), MIN_SUPPORTED_SHARE
    )
    return {
        row.value: row.share for row in frequent_values(rows, key, min_share).collect()
    }


def find_hot_keys(rows: DataFrame, key: Column) -> list:
    """Return up to 1,000 key values that are frequent enough to cause straggler tasks."""
    return list(_find_hot_key_shares(rows, key))


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
    *,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``facts``, including nulls, to spread them across the cluster.

    A hot key gets salts in proportion to its row count, and only its matches in ``other`` are replicated, once per salt.
    The salt hashes a row's content and input partition, so duplicates are spread too and task retries are deterministic.

    Hot keys are detected in an extra pass over ``stored`` if given, otherwise over ``facts``. A stream's hot keys can't
    be known in advance, so all of its keys get a small, fixed number of salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of unmatched partners")
    key_hash = F.xxhash64(*on)
    if facts.isStreaming:
        num_salts = F.lit(_SALTS_PER_SLOT)
    elif hot_keys := _find_hot_key_shares(
        facts if stored is None else stored, key_hash
    ):
        salt_counts = [
            ceil(2 * share * _SALTS_PER_SLOT * task_slots(facts.sparkSession))
            for share in hot_keys.values()
        ]
        num_salts = F.when(
            key_hash.isin(list(hot_keys)),
            F.map_from_arrays(F.lit(list(hot_keys)), F.lit(salt_counts))[key_hash],
        ).otherwise(1)
    else:
        return plain_join(facts, other, on, how, also)
    salted = facts.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *facts.columns), num_salts)
    )
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return plain_join(salted, replicated, [*on, "_salt"], how, also).drop("_salt")
