"""Find tree roots and connected components in a number of iterations logarithmic in their size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import Lookup

_HOPS_PER_PASS = 3


def find_roots(parents: DataFrame, scope_keys: Sequence[str] = ()) -> Lookup:
    """Follow ``parent`` links to find the ``root`` and ``depth`` of each ``node``.

    Within each ``scope_keys`` group, a non-root node has one row and a root has none. Nodes that lead into a cycle
    get nulls. Each iteration uses pointer jumping to quadruple the distance covered.
    """
    pointers = Lookup.of(
        parents.selectExpr(
            *scope_keys, "node", "parent AS root", "1L AS depth", "false AS arrived"
        )
    )
    unresolved_count = None
    while not pointers.is_empty:
        next_hop = pointers.select(
            *scope_keys,
            root="node",
            next_root="root",
            next_depth="depth",
            next_arrived="arrived",
        )
        df = pointers.rows
        for _ in range(_HOPS_PER_PASS):
            df = next_hop.join_to(df, [*scope_keys, "root"], "left").selectExpr(
                *scope_keys,
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        pointers = Lookup.of(df)
        previous_count = unresolved_count
        unresolved_count = pointers.rows.filter("NOT arrived").count()
        # Each iteration resolves the unresolved node nearest to a root, so no progress means only cycles remain.
        if unresolved_count in (0, previous_count):
            break
    result_cols = [
        F.when(F.col("arrived"), F.col(name)).alias(name) for name in ("root", "depth")
    ]
    return Lookup(
        pointers.rows.select(*scope_keys, "node", *result_cols), pointers.size_bytes
    )


def _to_undirected_edges(edges: DataFrame, src: str, dst: str) -> Lookup:
    ordered = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    return Lookup.of(ordered.filter("high <> low").distinct())


def find_connected_components(edges: DataFrame, src: str, dst: str) -> Lookup:
    """Map each ``node`` to its ``root``, the minimum node of its connected component. Roots themselves are omitted.

    Each iteration links every node to its minimum smaller neighbour and contracts each tree into its root. The number
    of remaining nodes at least halves every two iterations.
    """
    remaining = _to_undirected_edges(edges, src, dst)
    parent_links = [remaining.rows.selectExpr("high AS node", "low AS parent").limit(0)]
    while not remaining.is_empty:
        roots = find_roots(
            remaining.rows.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("parent")
            )
        )
        parent_links.append(roots.rows.selectExpr("node", "root AS parent"))
        relabeled = roots.select(high="node", high_root="root").join_to(
            remaining.rows, ["high"]
        )
        relabeled = roots.select(low="node", low_root="root").join_to(
            relabeled, ["low"], "left"
        )
        remaining = _to_undirected_edges(
            relabeled, "high_root", "coalesce(low_root, low)"
        )
    return find_roots(reduce(DataFrame.unionByName, parent_links)).select(
        "node", "root"
    )
