"""Geolocate IPv4 addresses with a range lookup implemented as a hash join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.parsing import ipv4_number
from studylake.operators.joins import Lookup

UNKNOWN = "unknown"
# Index of each field in a region string of the form ``country|0|province|city|isp``.
REGION_FIELD_INDEXES = {"country": 0, "province": 2, "city": 3, "isp": 4}
_BLOCK_BITS = 14
_MAX_IPV4_ADDRESS = 2**32 - 1


class IpRangeIndex:
    """IP ranges indexed by every block of 2^14 addresses that they overlap.

    An address is compared only with the ranges in its own block. Ranges never overlap each other, so exploding
    them into blocks adds at most 2^18 rows, regardless of their width.
    """

    def __init__(
        self, ranges: DataFrame, fields: Sequence[str] = tuple(REGION_FIELD_INDEXES)
    ):
        self.pieces = tuple(fields)
        start = "greatest(start_ip, 0)"
        end = f"least(end_ip, {_MAX_IPV4_ADDRESS})"
        self._blocks = Lookup.of(
            ranges.filter(f"{start} <= {end}").selectExpr(
                f"explode(sequence(shiftright({start}, {_BLOCK_BITS}), shiftright({end}, {_BLOCK_BITS}))) AS _block",
                "start_ip",
                "end_ip",
                *[
                    f"get(split(region_text, '[|]'), {REGION_FIELD_INDEXES[field]}) AS {field}"
                    for field in self.pieces
                ],
            )
        )

    @property
    def is_small(self) -> bool:
        return self._blocks.is_small

    def locate(self, df: DataFrame, ip_col: str = "ip") -> DataFrame:
        """Add the region fields to every row, using ``unknown`` for invalid or unmatched IPs and missing fields."""
        parsed = df.withColumn("_address", ipv4_number(ip_col))
        keyed = parsed.withColumn("_block", F.shiftright("_address", _BLOCK_BITS))
        joined = self._blocks.join_to(
            keyed, ["_block"], "left", F.expr("_address BETWEEN start_ip AND end_ip")
        )
        return joined.select(
            *df.columns,
            *[F.coalesce(field, F.lit(UNKNOWN)).alias(field) for field in self.pieces],
        )
