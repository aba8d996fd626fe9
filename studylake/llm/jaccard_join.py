"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Two sufficiently similar sets have overlapping prefixes under any global ordering of the shingles. The first ordering
sorts by ascending frequency and generates the candidates: each prefix shingle picks one of its sets as a
representative (its hub), and each set is routed to the hubs of its prefix shingles. Within a hub, a pair must pass the
prefix filter under every ordering before it is verified.

Exact duplicates collapse into one set, as do texts that fill the same template with the same number of unique words.
Skewed hubs are split into tiles of bounded size, and each tile emits one row per set rather than one per pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    find,
    from_lists,
    splitmix64,
    downcast_unsigned,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from studylake.llm.shingle_sets import find_shared_shingles
from studylake.llm.tasks import (
    Store,
    map_groups,
    row_key,
    unique_column_name,
    stored,
    working_tables,
)
from studylake.operators.graphs import find_connected_components
from studylake.operators.joins import Lookup, lookup_join, salted_join

_BLOCK_COLUMNS = 2048

Ragged = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Documents match if the Jaccard similarity of their shingles is at least ``percent``.

    ``orders`` (the number of global orderings) and ``tile_shingles`` and ``tile_sets`` (the number of shingles and
    sets on each side of a tile) only affect performance.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    tile_shingles: int = 400_000
    tile_sets: int = 800

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and orders must be positive, and percent between 1 and 100"
            )


def _take_rows(lists: Ragged, rows: np.ndarray) -> Ragged:
    values, offsets = lists
    lengths = np.diff(offsets)[rows]
    return values[ranges(offsets[rows], lengths)], lengths_to_offsets(lengths)


def _intersection_sizes(
    lists: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` rows of ``lists``."""
    sides = [_take_rows(lists, left), _take_rows(lists, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    block_bounds = np.arange(0, len(common) + _BLOCK_COLUMNS, _BLOCK_COLUMNS)
    coords = []
    for values, offsets in sides:
        columns, is_common = find(common, values)
        order = np.argsort(downcast_unsigned(columns[is_common]), kind="stable")
        rows = offsets_to_parent_indices(offsets)[is_common][order]
        columns = columns[is_common][order]
        coords.append(
            (rows, columns % _BLOCK_COLUMNS, np.searchsorted(columns, block_bounds))
        )
    counts = np.zeros((len(left), len(right)))
    for block in range(len(block_bounds) - 1):
        matrices = [
            np.zeros((size, min(len(common), _BLOCK_COLUMNS)), np.float32)
            for size in counts.shape
        ]
        for matrix, (rows, columns, bounds) in zip(matrices, coords):
            matrix[
                rows[bounds[block] : bounds[block + 1]],
                columns[bounds[block] : bounds[block + 1]],
            ] = 1
        counts += matrices[0] @ matrices[1].T
    return counts


def compute_prefixes(
    shared: Ragged, sizes: np.ndarray, percent: int, ordering: int
) -> Ragged:
    """Return the shared shingles in each set's prefix under the given global ordering.

    Shingles unique to one document always sort first, so they take up prefix slots without producing candidates.
    Ordering 0 keeps the shared shingles in input order (ascending frequency); each other one sorts by a different hash.
    """
    values, offsets = shared
    if ordering:
        values = values[
            np.lexsort(
                (
                    splitmix64(splitmix64(values) + np.uint64(ordering)),
                    offsets_to_parent_indices(offsets),
                )
            )
        ]
    lengths = np.maximum(np.diff(offsets) - (percent * sizes + 99) // 100 + 1, 0)
    return values[ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _join_tile(
    settings: JoinSettings, count_links: bool, tile: pa.RecordBatch
) -> dict[str, Any]:
    """Return each matched set's component root (``peer``) and matching document count (``links``) within one tile."""
    tile = tile.sort_by("set_id")
    ids, sizes, copies, block = (
        tile[name].to_numpy() for name in ("set_id", "n_shingles", "copies", "block")
    )
    values, offsets = from_lists(tile["shared"])
    shared = values.to_numpy(), offsets
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    cutoff = settings.percent * np.add.outer(sizes[left], sizes[right])
    candidates = (100 + settings.percent) * np.minimum.outer(
        np.diff(offsets)[left], np.diff(offsets)[right]
    ) >= cutoff
    if low == high:
        candidates &= np.less.outer(left, right)
    if count_links and candidates.any():
        # Avoid double counting: a pair that shares several hubs is only counted at the one with the lowest id.
        hubs, hub_offsets = from_lists(tile["lesser_hubs"])
        candidates &= (
            _intersection_sizes((hubs.to_numpy(), hub_offsets), left, right) == 0
        )
    for ordering in range(settings.orders):
        if candidates.any():
            candidates &= (
                _intersection_sizes(
                    compute_prefixes(shared, sizes, settings.percent, ordering),
                    left,
                    right,
                )
                > 0
            )

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    left = left[rows]
    right = right[columns]
    remaining = np.ix_(rows, columns)
    verified = (100 + settings.percent) * _intersection_sizes(
        shared, left, right
    ) >= cutoff[remaining]
    left_idx, right_idx = np.nonzero(candidates[remaining] & verified)
    src, dst = left[left_idx], right[right_idx]
    degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = _find_component_roots(len(ids), src, dst)
    has_match = degrees > 0
    return {
        "set_id": ids[has_match],
        "peer": ids[roots[has_match]],
        "links": degrees[has_match].astype(np.int64),
    }


def _min_overlap(settings: JoinSettings) -> Column:
    return F.expr(f"({settings.percent} * n_shingles + 99) div 100")


def _add_set_digest(df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add a ``digest`` of each row's set size and shared shingles. Rows with equal digests match the same rows."""
    can_match = (F.size("shared") > 0) & (F.size("shared") >= _min_overlap(settings))
    hashes = [
        F.xxhash64(F.lit(field), "n_shingles", "shared").alias(field)
        for field in ("low", "high")
    ]
    columns = {"digest": F.struct(*hashes), "shared": F.col("shared")}
    return df.withColumns(
        {name: F.when(can_match, value) for name, value in columns.items()}
    )


def _assign_hubs(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign ``hubs`` to each set that shares a prefix shingle with another set under the first ordering."""
    prefix = F.slice(
        "shared", 1, (F.size("shared") - _min_overlap(settings) + 1).cast("int")
    )
    load = F.greatest(
        F.size("shared"), F.lit(settings.tile_shingles // settings.tile_sets)
    ).alias("load")
    hub_score = (F.col("commonness") / F.col("n_shingles")).alias("typical")
    postings = sets.select(
        "set_id", load, hub_score, F.explode(prefix).alias("shingle")
    )
    # A near-duplicate cluster's most representative set has nearly all its shingles, so the cluster maps to one hub.
    hubs = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.expr("max((typical, set_id)).set_id AS hub")
    )
    routed = salted_join(
        postings.drop("typical"), hubs.filter("sets > 1").drop("sets"), ["shingle"]
    )
    return routed.groupBy("set_id", "load").agg(F.collect_set("hub").alias("hubs"))


def _join_within_hubs(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Compare the members of each ``hub`` pairwise, skipping pairs where both are marked ``settled``."""
    block_counts = members.groupBy("hub").agg(
        F.expr(
            f"ceil(sum(if(settled, 0, load)) / {settings.tile_shingles}) AS open_blocks"
        ),
        F.expr(
            f"ceil(sum(if(settled, load, 0)) / {settings.tile_shingles}) AS settled_blocks"
        ),
    )
    assignments = lookup_join(
        members, block_counts.filter("open_blocks > 0"), ["hub"]
    ).selectExpr(
        "hub",
        "set_id",
        "filter(hubs, other -> other < hub) AS lesser_hubs",
        "if(settled, open_blocks, 0) + pmod(xxhash64(set_id), if(settled, settled_blocks, open_blocks)) AS block",
        "open_blocks + if(settled, 0, settled_blocks) AS partners",
    )
    tiles = (
        assignments.join(
            sets.select("set_id", "n_shingles", "copies", "shared"), "set_id"
        )
        .withColumn("partner", F.expr("explode(sequence(0L, partners - 1))"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    kernel = partial(_join_tile, settings, count_links)
    return map_groups(
        tiles.groupBy("hub", "low", "high"),
        kernel,
        "set_id bigint, peer bigint, links bigint",
    )


def _build_similarity_edges(
    sets: DataFrame, settings: JoinSettings, count_links: bool, store: Store
) -> DataFrame:
    """Return (``set_id``, ``peer``) edges that have the same connected components as the full similarity graph."""
    members = store(_assign_hubs(sets, settings)).withColumn("hub", F.explode("hubs"))
    if count_links:
        return store(
            _join_within_hubs(
                members.withColumn("settled", F.lit(False)), sets, settings, True
            )
        )

    # For skewed hubs, compare every member with the hub first, then skip pairs already in the hub's component.
    hub_loads = members.groupBy("hub").agg(
        (F.sum("load") > settings.tile_shingles).alias("crowded")
    )
    skewed = Lookup.of(hub_loads.filter("crowded"))
    flagged = skewed.join_to(members, ["hub"], "left").withColumn(
        "settled", F.expr("crowded IS TRUE AND set_id <> hub")
    )
    initial_edges = store(_join_within_hubs(flagged, sets, settings, False))
    if skewed.is_empty:
        return initial_edges
    roots = find_connected_components(initial_edges, "set_id", "peer")
    pending = roots.select(set_id="node", own_root="root").join_to(
        skewed.join_to(members, ["hub"]), ["set_id"], "left"
    )
    pending = roots.select(hub="node", hub_root="root").join_to(
        pending, ["hub"], "left"
    )
    pending = pending.withColumn(
        "settled", F.expr("coalesce(own_root, set_id) = coalesce(hub_root, hub)")
    )
    return initial_edges.unionByName(
        store(_join_within_hubs(pending, sets, settings, False))
    )


def _cluster_sets(
    df: DataFrame, settings: JoinSettings, count_links: bool, store: Store
) -> DataFrame:
    """Return the component ``root`` and per-row match count ``n_links`` for each ``digest`` with at least one match."""
    distinct_sets = df.groupBy("digest", "n_shingles", "commonness", "shared").agg(
        F.count("*").alias("copies")
    )
    # Rows with the same digest match each other unless their unique shingles push them below the threshold.
    self_match_expr = f"{100 + settings.percent}L * size(shared) >= {2 * settings.percent} * n_shingles"
    columns = {
        "set_id": F.monotonically_increasing_id(),
        "own_links": F.expr(f"if({self_match_expr}, copies - 1, 0)"),
    }
    sets = store(distinct_sets.withColumns(columns))
    edges = _build_similarity_edges(sets, settings, count_links, store)
    roots = find_connected_components(edges, "set_id", "peer").rows.withColumnRenamed(
        "node", "set_id"
    )
    return (
        sets.join(roots, "set_id", "left")
        .join(
            edges.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .selectExpr(
            "digest",
            "coalesce(root, set_id) AS root",
            "own_links + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )


def _cluster_rows(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return ``n_shingles`` per ``row_key``, plus ``n_links`` and the canonical row (``leader``) for matched rows."""
    with working_tables() as store:
        rows = store(
            _add_set_digest(
                find_shared_shingles(docs, settings.shingle_words), settings
            )
        )
        eligible = rows.filter("digest IS NOT NULL")
        clusters = _cluster_sets(eligible, settings, count_links, store)
        doc_ids = docs.select(row_key().alias("row_key"), "doc_id").distinct()
        clustered = salted_join(
            eligible.select("row_key", "digest").distinct(),
            clusters,
            ["digest"],
            stored=eligible,
        )
        members = store(clustered.drop("digest").join(doc_ids, "row_key"))
        leader = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        )
        with_leader = salted_join(
            members.drop("doc_id"),
            members.groupBy("root").agg(leader.alias("leader")),
            ["root"],
        )
        sizes = rows.groupBy("row_key").agg(F.min("n_shingles").alias("n_shingles"))
        return stored(sizes.join(with_leader.drop("root"), "row_key", "left"))


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    ``text`` is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a
    single shingle. Null or blank texts have no shingles and match nothing. Duplicate rows match each other.
    ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns are ignored.

    ``count_links`` adds ``n_links``, the exact number of other rows that each row matches. This requires comparing
    every matching pair of distinct sets. Without it, the cost of a near-duplicate cluster is linear in its size.
    """
    rows = docs.select("doc_id", row_key().alias("row_key")).join(
        _cluster_rows(docs, settings, count_links), "row_key"
    )
    link_exprs = ["coalesce(n_links, 0) AS n_links"] if count_links else []
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        *link_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component of :func:`similarity_classes`.

    All columns are preserved. Ties on id are broken by a hash of the text. Rows with the same id and text are
    deduplicated even if the text has no words.
    """
    canonical_rows = _cluster_rows(docs, settings, False).filter(
        "leader IS NULL OR leader.row_key = row_key"
    )
    key_col = unique_column_name(docs, "_row_key")
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        canonical_rows.select(F.col("row_key").alias(key_col)), key_col
    ).drop(key_col)
