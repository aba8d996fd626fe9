"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by path. Template elements have the same layout and text on every page, and
thus no entropy, whereas articles vary between pages. Each merged node is scored from 0 to 1:

- ``presentation``: the entropy of its styles, where a style is the sequence of its children
- ``content``: one minus the mean entropy of its text blocks' distributions across pages
- ``importance``: the composite of both scores over its subtree

Low-importance subtrees are then pruned from each page. Entropy can't detect noise that is unique to each page, such as
reader comments, or any noise on a host with only one or two pages. Subtrees whose markup identifies them as boilerplate
therefore get importance 0, and only the range of remaining blocks around the highest-weighted node is kept.

A page's ``layout`` is a hash of its node list. No group or value holds more nodes than a single layout, so a host's
tree can be arbitrarily large.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from math import log
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import splitmix64, offsets_to_parent_indices
from studylake.llm.html_tree import (
    LIST_TAGS,
    TEXT_TAGS,
    Node,
    Page,
    parse_page,
    stable_hash,
)
from studylake.llm.tasks import (
    Store,
    kernel_column,
    map_chunks,
    map_groups,
    stored,
    text_column,
    working_tables,
)
from studylake.llm.text import Words, decode_texts
from studylake.llm.url_filter import url_host
from studylake.operators.joins import Lookup

NOISE_THRESHOLD = 0.35
# Pseudocount added to the page count to smooth entropies, since a small sample of pages can match by chance.
_UNSEEN_PAGES = 4
_ATTENUATION = 0.9
_LINK_DENSITY_THRESHOLD = 0.8
_HEADLINE_FACTOR = 3
# Below this share of the main node's pages, a node may belong to a widely copied article, so duplicates count once.
_TEMPLATE_SHARE = 0.6
# Number of n-gram MinHashes used to distinguish articles, so that near-duplicates also count roughly once.
_SKETCH_SIZE = 5
_PHRASE_WORDS = 3

_FEATURES_SCHEMA = (
    "host string, layout bigint, node bigint, parent bigint, depth int, label string, is_furniture boolean, "
    "is_style boolean, feature bigint, chars bigint"
)
_TREE_SCHEMA = (
    "host string, node bigint, parent bigint, label string, pages bigint, mean_chars double, "
    "presentation double, content double, importance double"
)
_BRANCHES_SCHEMA = (
    f"{_TREE_SCHEMA}, home bigint, depth int, styles bigint, chars bigint, "
    "waiting bigint, branch_chars bigint, weighted double, is_top boolean"
)


class NodeRating(NamedTuple):
    """A node's scores across its host's pages. The defaults apply no penalty to nodes that other pages lack."""

    importance: float = 1.0
    content: float = 1.0
    mean_chars: float = 0.0
    pages: float = 0.0
    articles: float = 1.0

    def without_copies(self) -> NodeRating:
        """Return the rating with its scores floored at that of a text that occurs once per distinct article."""
        min_score = 1 - log(self.articles) / log(self.articles + _UNSEEN_PAGES)
        return self._replace(
            importance=max(self.importance, min_score),
            content=max(self.content, min_score),
        )


_UNRATED = NodeRating()


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def _host() -> Column:
    return F.coalesce(url_host(text_column("url")), F.lit("")).alias("host")


def _layout_hash(page: Page) -> int:
    return stable_hash(" ".join(str(node.key) for node in page.nodes))


def _with_ancestors(nodes: list[Node]) -> set[Node]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _find_boilerplate_nodes(page: Page) -> set[Node]:
    """Return nodes marked up as boilerplate and their descendants, excluding wrappers around the article."""
    main_ancestors = _with_ancestors(
        [node for node in page.nodes if node.tag == "main"]
    )
    headline_ancestors = _with_ancestors([block.node for block in page.headlines()])
    branch_chars = {node: node.chars for node in page.nodes}
    for node in reversed(page.nodes[1:]):
        branch_chars[node.parent] += branch_chars[node]
    boilerplate = set()
    for node in page.nodes:
        is_dominant = (
            node.tag == "article"
            or node.tag != "header"
            and 2 * branch_chars[node] > branch_chars[page.nodes[0]]
        )
        is_wrapper = (
            node in main_ancestors or node in headline_ancestors and is_dominant
        )
        if node.parent in boilerplate or node.is_furniture and not is_wrapper:
            boilerplate.add(node)
    return boilerplate


def _extract_features(rows: pa.RecordBatch) -> dict[str, Any]:
    """For each node of each page, emit one style row and one row per distinct text block."""
    records = []
    for host, html in zip(decode_texts(rows["host"]), decode_texts(rows["html"])):
        page = parse_page(html)
        boilerplate, layout_key = _find_boilerplate_nodes(page), (
            host,
            _layout_hash(page),
        )
        paths = {
            n: (
                *layout_key,
                n.key,
                n.parent and n.parent.key,
                n.depth,
                n.label,
                n in boilerplate,
            )
            for n in page.nodes
        }
        records += [
            (*path, True, stable_hash(" ".join(node.style)), node.chars)
            for node, path in paths.items()
        ]
        records += [
            (*paths[node], False, feature, 0)
            for node, feature in {(b.node, b.feature) for b in page.blocks}
        ]
    return dict(zip(_column_names(_FEATURES_SCHEMA), zip(*records)))


def _extract_page_features(pages: DataFrame) -> DataFrame:
    return map_chunks(
        pages.select(_host(), text_column("html")),
        _extract_features,
        _FEATURES_SCHEMA,
        sized_by="html",
    )


def _rate_branches(nodes: pa.RecordBatch) -> dict[str, Any]:
    """Compute composite importance bottom-up, weighting each child by the text length of its subtree.

    Nodes still ``waiting`` for children are left unscored. ``is_top`` marks nodes with no parent in this group.
    """
    tree = nodes.sort_by([("depth", "descending"), ("node", "ascending")]).to_pydict()
    node_index = {key: i for i, key in enumerate(tree["node"])}
    chars, waiting, branch_chars, weighted = (
        tree[name] for name in ("chars", "waiting", "branch_chars", "weighted")
    )
    importance = [None] * len(chars)
    for i, parent in enumerate(tree["parent"]):
        if waiting[i]:
            continue
        importance[i] = 1.0
        if branch_chars[i]:
            branch_score = weighted[i] / branch_chars[i]
            style_weight = (
                1 - _ATTENUATION ** tree["styles"][i]
                if branch_chars[i] > chars[i]
                else 0
            )
            importance[i] = max(
                branch_score,
                style_weight * tree["presentation"][i]
                + (1 - style_weight) * branch_score,
            )
        if parent in node_index:
            waiting[node_index[parent]] -= 1
            branch_chars[node_index[parent]] += branch_chars[i]
            weighted[node_index[parent]] += branch_chars[i] * importance[i]
    return tree | {
        "importance": importance,
        "is_top": [parent not in node_index for parent in tree["parent"]],
    }


def _add_to_parents(
    nodes: DataFrame, children: DataFrame, **increments: str
) -> DataFrame:
    """Increment each named column by the sum of its SQL expression over the node's children."""
    sums = children.groupBy("host", F.col("parent").alias("node")).agg(
        *(F.expr(f"sum({expr}) AS more_{name}") for name, expr in increments.items())
    )
    updated_columns = {
        name: F.expr(f"{name} + coalesce(more_{name}, 0)") for name in increments
    }
    return (
        nodes.join(sums, ["host", "node"], "left")
        .withColumns(updated_columns)
        .select(*nodes.columns)
    )


def _rate_trees(nodes: DataFrame, store: Store) -> DataFrame:
    """Iteratively score nodes grouped by ``home``, aggregating completed subtrees into their parents after each pass.

    ``home`` is a node's minimum layout hash. A parent appears in every layout that its children do, so ``home`` changes
    only about ln(layouts) times along a path. A few passes are therefore enough, regardless of page depth.
    """
    initial_columns = {
        "waiting": F.expr("0L"),
        "branch_chars": F.col("chars"),
        "weighted": F.expr("chars * content"),
    }
    unrated = _add_to_parents(nodes.withColumns(initial_columns), nodes, waiting="1")
    rated = []
    while True:
        branches = store(
            map_groups(
                unrated.groupBy("host", "home"), _rate_branches, _BRANCHES_SCHEMA
            )
        )
        rated.append(branches.filter("waiting = 0"))
        unrated = branches.filter("waiting > 0")
        if unrated.isEmpty():
            return reduce(lambda acc, df: acc.unionByName(df), rated).select(
                *_column_names(_TREE_SCHEMA)
            )
        increments = {
            "waiting": "-1",
            "branch_chars": "branch_chars",
            "weighted": "branch_chars * importance",
        }
        unrated = _add_to_parents(unrated, rated[-1].filter("is_top"), **increments)


def _merge_trees(features: DataFrame, store: Store) -> DataFrame:
    group_keys = ["host", "node", "parent", "depth", "label"]
    features = features.filter("host <> ''").groupBy(*group_keys, "is_style", "feature")
    features = features.agg(
        F.count("*").alias("seen"),
        F.sum("chars").alias("chars"),
        F.min("is_furniture").alias("is_furniture"),
        F.min("layout").alias("home"),
    )
    merged = features.groupBy(*group_keys).agg(
        F.expr("sum(seen) FILTER (WHERE is_style) AS pages"),
        F.expr("count_if(is_style) AS styles"),
        F.expr("sum(seen * ln(seen)) FILTER (WHERE is_style) AS style_order"),
        F.expr("avg(ln(seen)) FILTER (WHERE NOT is_style) AS text_spread"),
        F.sum("chars").alias("chars"),
        F.min("is_furniture").alias("is_furniture"),
        F.min("home").alias("home"),
    )
    entropies = {
        "presentation": F.expr(
            f"1 - style_order / pages / ln(pages + {_UNSEEN_PAGES})"
        ),
        "content": F.expr(
            f"1 - coalesce(text_spread, 0) / ln(pages + {_UNSEEN_PAGES})"
        ),
    }
    nodes = store(merged.filter("pages > 1").withColumns(entropies))
    # Normalize by the host's highest content score, so that a host whose pages are all duplicates keeps its article.
    max_scores = (
        nodes.filter("chars > 0 AND NOT is_furniture")
        .groupBy("host")
        .agg(F.max("content").alias("best"))
    )
    normalized = {
        "content": F.expr("least(content / coalesce(best, 1), 1)"),
        "mean_chars": F.expr("chars / pages"),
    }
    nodes = Lookup.of_stored(store(max_scores)).join_to(
        nodes, ["host"], "left", stored=nodes
    )
    return _rate_trees(nodes.withColumns(normalized), store)


def _compute_sketches(rows: pa.RecordBatch) -> dict[str, Any]:
    """Return each page's rare nodes with repeated features, and a MinHash sketch of its text with repeats removed."""
    nodes, texts = [], []
    for page, ratings in _iter_rated_pages(rows):
        page_cutoff = _TEMPLATE_SHARE * ratings.get(page.nodes[0].key, _UNRATED).pages
        nodes.append(
            [
                key
                for key, r in ratings.items()
                if r.pages < page_cutoff and min(r.importance, r.content) < 1
            ]
        )
        texts.append(extract_article_text(page, ratings) if nodes[-1] else "")
    words = Words.normalized(pa.array(texts), "LM")
    window_starts, offsets = words.windows(_PHRASE_WORDS)
    hashes = words.phrase_hashes(window_starts, _PHRASE_WORDS)
    row_indices = offsets_to_parent_indices(offsets)
    sketches = np.full((_SKETCH_SIZE, len(texts)), np.iinfo(np.int64).max)
    for min_hashes in sketches:
        hashes = splitmix64(hashes)
        np.minimum.at(min_hashes, row_indices, hashes.view(np.int64))
    return {"host": rows["host"], "nodes": nodes, "sketch": sketches.T.tolist()}


def _with_article_counts(
    trees: DataFrame, pages: DataFrame, features: DataFrame, store: Store
) -> DataFrame:
    """Add ``articles``: each node's estimated distinct article count where it matters, otherwise its page count."""
    trees = trees.withColumn("articles", F.col("pages").cast("double"))
    has_rare = F.expr(
        f"min(pages) FILTER (WHERE least(importance, content) < 1) < {_TEMPLATE_SHARE} * max(pages)"
    )
    hosts = Lookup.of_stored(
        store(trees.groupBy("host").agg(has_rare.alias("has_rare")).filter("has_rare"))
    )
    if hosts.is_empty:
        return trees
    df = pages.select(_host(), text_column("html"))
    df = _with_ratings(
        hosts.join_to(df, ["host"], "left_semi", stored=df), features, trees, store
    )
    sketches = map_chunks(
        df,
        _compute_sketches,
        "host string, nodes array<bigint>, sketch array<bigint>",
        sized_by="html",
    )
    by_node = sketches.select("host", F.explode("nodes").alias("node"), "sketch")
    hash_counts = (
        by_node.select("host", "node", F.posexplode("sketch"))
        .distinct()
        .groupBy("host", "node", "pos")
        .count()
    )
    article_counts = store(
        hash_counts.groupBy("host", "node").agg(F.median("count").alias("counted"))
    )
    trees = trees.join(article_counts, ["host", "node"], "left")
    return trees.withColumn("articles", F.coalesce("counted", "articles")).drop(
        "counted"
    )


def _build_trees(pages: DataFrame, features: DataFrame, store: Store) -> DataFrame:
    return _with_article_counts(_merge_trees(features, store), pages, features, store)


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Build a site style tree for each ``host`` from the pages' ``url`` and ``html`` columns.

    Returns one row per ``node`` shared by at least two of a host's pages, with its ``parent``, ``label``, number of
    ``pages``, ``mean_chars`` of its own text, and scores. Pages without a host are excluded. Trees are merged with
    Spark aggregations, so a host can have any number of pages.

    ``articles`` also counts pages, but duplicates count roughly once for rare nodes with repeated features.
    """
    with working_tables() as store:
        return stored(_build_trees(pages, store(_extract_page_features(pages)), store))


def _is_paragraph(node: Node) -> bool:
    """Return whether a node acts as a paragraph of its parent rather than as a separate container."""
    is_one_line = node.tag in ("div", "td") and not node.style and node.n_blocks <= 1
    return is_one_line or node.tag in TEXT_TAGS or node.tag in LIST_TAGS


def _compute_content_weights(
    nodes: list[Node], ratings: Mapping[Node, NodeRating]
) -> dict[Node, float]:
    """Compute each container's score-weighted non-link text length, averaging this page with the host's mean."""
    weights = dict.fromkeys(nodes, 0.0)
    for node in reversed(nodes):
        importance, content, mean_chars, pages, _ = ratings[node]
        if node.chars:
            smoothed_chars = (node.chars + (mean_chars if pages else node.chars)) / 2
            weights[node] += (
                smoothed_chars
                * (1 - node.link_chars / node.chars)
                * importance
                * content
            )
        if _is_paragraph(node):
            weights[node.parent] += weights.pop(node)
    return weights


def _find_main_node(
    page: Page, weights: Mapping[Node, float], boilerplate: set[Node]
) -> Node:
    """Return the highest-weighted container, boosting those with a headline.

    Nodes in ``<article>`` or ``<main>`` subtrees take priority if any of them has a headline.
    """
    semantic_nodes = set()
    for node in page.nodes:
        if (
            node.tag in ("article", "main") or node.parent in semantic_nodes
        ) and node not in boilerplate:
            semantic_nodes.add(node)
    headline_nodes = {
        block.node.parent if _is_paragraph(block.node) else block.node
        for block in page.headlines()
    }
    preferred = semantic_nodes if headline_nodes & semantic_nodes else set()

    def rank_key(node: Node) -> tuple[bool, float]:
        return node in preferred and weights[node] > 0, weights[node] * (
            _HEADLINE_FACTOR if node in headline_nodes else 1
        )

    return max(weights, key=rank_key)


def _find_article_range(
    page: Page, main: Node, weights: Mapping[Node, float], keep_mask: list[bool]
) -> range:
    """Return the range of block indices from the article's headline through its last section."""
    article_node = main
    while article_node and article_node.tag != "article":
        article_node = article_node.parent
    if article_node:
        start, end = article_node.first, article_node.end
    else:
        sections = [main]
        if main.classes or main.tag == "section":
            sections += [node for node in weights if node.kind == main.kind]
        if not any(block.tag == "h1" for block in page.blocks[main.first : main.end]):
            sections += [
                node
                for node in weights
                if node.parent is main.parent and 2 * weights[node] >= weights[main]
            ]
        start, end = min(node.first for node in sections), max(
            node.end for node in sections
        )
        if main.depth > 1:
            sibling_indices = [
                i
                for i, block in enumerate(page.blocks)
                if block.node is main.parent and keep_mask[i]
            ]
            start, end = min([start, *sibling_indices]), max(
                [end, *(i + 1 for i in sibling_indices)]
            )
    headlines = [i for i in range(end) if keep_mask[i] and page.blocks[i].tag == "h1"]
    return range(headlines[-1] if headlines and headlines[-1] < start else start, end)


def extract_article_text(
    page: Page,
    site_ratings: Mapping[int, NodeRating],
    threshold: float = NOISE_THRESHOLD,
) -> str:
    """Extract a page's article text, one block per line, using its host's node ratings."""
    dropped, ratings = _find_boilerplate_nodes(page), {
        node: site_ratings.get(node.key, _UNRATED) for node in page.nodes
    }
    weights = _compute_content_weights(
        [node for node in page.nodes if node not in dropped], ratings
    )
    main = _find_main_node(page, weights, dropped)
    main_path = _with_ancestors([main])
    min_pages = _TEMPLATE_SHARE * ratings[main].pages
    ratings = {
        node: r if r.pages >= min_pages else r.without_copies()
        for node, r in ratings.items()
    }
    for node in page.nodes:
        is_noise = node.tag == "article" or ratings[node].importance < threshold
        if node.parent in dropped or is_noise and node not in main_path:
            dropped.add(node)
    for node in page.nodes:
        if (
            ratings[node].content < threshold
            or node is not main
            and node.link_chars > _LINK_DENSITY_THRESHOLD * node.chars
        ):
            dropped.add(node)
    keep_mask = [block.node not in dropped for block in page.blocks]
    return "\n".join(
        page.blocks[i].text
        for i in _find_article_range(page, main, weights, keep_mask)
        if keep_mask[i]
    )


def _hash_layouts(rows: pa.RecordBatch) -> dict[str, Any]:
    return {
        "layout": [
            _layout_hash(parse_page(html)) for html in decode_texts(rows["html"])
        ]
    }


def _with_ratings(
    rows: DataFrame, features: DataFrame, trees: DataFrame, store: Store
) -> DataFrame:
    """Join each ``host`` and ``html`` row to its node ``ratings``, which are aggregated once per layout."""
    nodes = store(
        features.filter("is_style").select("host", "layout", "node").distinct()
    )
    rating = F.array(
        *(F.col(name).cast("double") for name in NodeRating._fields)
    ).alias("rating")
    rating_lookup = Lookup.of_stored(store(trees.select("host", "node", rating)))
    grouped = rating_lookup.join_to(nodes, ["host", "node"], stored=nodes).groupBy(
        "host", "layout"
    )
    layouts = Lookup.of(
        grouped.agg(
            F.expr(
                "to_json(map_from_entries(collect_list(struct(node, rating)))) AS ratings"
            )
        )
    )
    layout = kernel_column(
        rows.sparkSession, _hash_layouts, "layout bigint", html=F.col("html")
    )["layout"]
    roots = features.filter("is_style AND depth = 0")
    return layouts.join_to(
        rows.withColumn("layout", layout), ["host", "layout"], "left", stored=roots
    )


def _iter_rated_pages(
    rows: pa.RecordBatch,
) -> Iterator[tuple[Page, Mapping[int, NodeRating]]]:
    encoded = rows["ratings"].fill_null("{}").dictionary_encode()
    layout_ratings = [
        {
            int(node): NodeRating(*rating)
            for node, rating in json.loads(ratings_json).items()
        }
        for ratings_json in encoded.dictionary.to_pylist()
    ]
    for html, layout_index in zip(
        decode_texts(rows["html"]), encoded.indices.to_pylist()
    ):
        yield parse_page(html), layout_ratings[layout_index]


def _extract(threshold: float, rows: pa.RecordBatch) -> dict[str, Any]:
    return {
        "text": [
            extract_article_text(page, ratings, threshold)
            for page, ratings in _iter_rated_pages(rows)
        ]
    }


def extract_main_text(
    pages: DataFrame, trees: DataFrame | None = None, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines. ``trees`` is the output of :func:`build_site_style_trees` and is built from ``pages`` by default.

    Null or empty HTML yields an empty string. Pages without a host or tree are scored on their markup alone, and ties
    in weight go to the first node. Duplicate rows and rows with null IDs are preserved. Other columns are ignored.
    """
    df = pages.select("page_id", text_column("url"), text_column("html"), _host())
    with working_tables() as store:
        features = store(_extract_page_features(pages))
        df = _with_ratings(
            df,
            features,
            _build_trees(pages, features, store) if trees is None else trees,
            store,
        )
    inputs = {"html": F.col("html"), "ratings": F.col("ratings")}
    extracted = kernel_column(
        pages.sparkSession, partial(_extract, threshold), "text string", **inputs
    )
    return df.select("page_id", "url", extracted["text"].alias("text"))
