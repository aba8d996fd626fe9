"""Test the generic operators against brute-force results on random data with hot keys, ties and cycles."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from studylake.operators import graphs, intervals, joins, markov, timelines
from studylake.operators.addresses import IpRangeIndex
from studylake.operators.coverage import first_coverage
from studylake.operators.frequent import frequent_values
from studylake.session import session_settings
from tests import brute_force
from tests.comparison import assert_same_table, to_sorted_tuples


@pytest.fixture(params=["spark", "spark_without_broadcast"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def skewed(spark_without_broadcast):
    """Return a skewed fact table (1/3 of keys are 0, 1/6 are null) and a dimension with most keys duplicated."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 1000 END AS key"
    fact_df = spark_without_broadcast.range(30_000, numPartitions=40).selectExpr(
        "id AS fact", key_expr
    )
    return fact_df, spark_without_broadcast.range(1500).selectExpr(
        "id % 800 AS key", "id AS partner"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    fact_df, dim_df = skewed
    assert_same_table(
        joins.salted_join(fact_df, dim_df, ["key"], how),
        fact_df.join(dim_df, "key", how),
    )


@pytest.mark.parametrize(
    "columns", [["fact", "key"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salted_join_spreads_hot_and_null_keys_across_partitions(skewed, columns):
    def max_partition_fraction(df):
        sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    fact_df = skewed[0].select(*columns)
    dim_df = skewed[1]
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(fact_df.sparkSession, settings):
        assert max_partition_fraction(fact_df.join(dim_df, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(joins.salted_join(fact_df, dim_df, ["key"], "left"))
            < 1 / 6
        )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="unmatched partners"):
        joins.salted_join(*skewed, ["key"], "full")


def test_lookup_is_measured_by_its_uncompressed_size(spark):
    lookup = joins.Lookup.of(
        spark.range(100).selectExpr("id", "repeat('x', 10000) AS text")
    )
    assert 1_000_000 < lookup.size_bytes < 1_010_000
    with session_settings(spark, {joins.BROADCAST_SETTING: "1000000"}):
        assert not lookup.is_small
    assert lookup.is_small


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000)
    value_col = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 3000 THEN -2 WHEN id > 399400 THEN -3 ELSE id END"
    )
    estimates = dict(
        frequent_values(df, value_col, 0.004).select("value", "num").collect()
    )
    assert estimates == pytest.approx({-1: 133_334, -2: 2000}, abs=120)


def test_ip_lookup_includes_both_bounds_of_narrow_and_wide_ranges(either_spark):
    rng = Random(1)
    bounds = sorted(
        rng.sample(range(2**24), 60) + [2**31 - 5, 2**31 + 5, 2**32 - 2, 2**32 - 1]
    )
    ranges = [(low, high, f"c|0|{low}") for low, high in zip(bounds[::2], bounds[1::2])]
    expected = {
        ".".join(map(str, ip_int.to_bytes(4, "big"))): next(
            (str(low) for low, high, _ in ranges if low <= ip_int <= high), "unknown"
        )
        for ip_int in {
            min(bound + offset, 2**32 - 1) for bound in bounds for offset in (-1, 0, 1)
        }
    }
    ranges_df = either_spark.createDataFrame(
        ranges, "start_ip bigint, end_ip bigint, region_text string"
    )
    ips_df = either_spark.createDataFrame([(ip,) for ip in expected], "ip string")
    assert to_sorted_tuples(
        IpRangeIndex(ranges_df, ["province"]).locate(ips_df)
    ) == sorted(expected.items())


@pytest.fixture(scope="module")
def spans():
    """Return (id, key, start, end) tuples that include overlapping, adjacent, duplicate and empty intervals."""
    rng = Random(2)
    starts = [(rng.choice([0, 0, 1, 2, 3]), rng.randrange(150)) for _ in range(160)]
    return [
        (n, key, start, start + rng.choice([0, 1, 2, 5, 30]))
        for n, (key, start) in enumerate(starts)
    ]


def _make_spans_dataframe(spark, spans):
    return spark.createDataFrame(
        spans, "number bigint, key bigint, first bigint, last bigint"
    )


@pytest.mark.parametrize(
    ("block", "most_cuts"), [(16, 20), (3, 4)], ids=["one step", "three steps"]
)
def test_first_coverage_assigns_each_position_to_earliest_interval(
    spark, spans, block, most_cuts
):
    owners = {}
    for span_id, key, start, end in spans:
        for position in range(start, end):
            owners.setdefault((key, position), span_id)
    spans_df = _make_spans_dataframe(spark, spans).toDF("owner", "key", "low", "high")
    assert dict(
        first_coverage(spans_df, ["key"], 180, block, most_cuts).collect()
    ) == Counter(owners.values())


def test_first_coverage_is_exact_up_to_max_bigint(spark):
    end = 2**63 - 1
    spans = [
        (0, 10**12, 10**15),
        (1, 5, 10**12 + 7),
        (2, end - 3, end),
        (3, 0, end),
        (4, 9, end - 1),
    ]
    spans_df = spark.createDataFrame(spans, "owner int, low bigint, high bigint")
    assert to_sorted_tuples(first_coverage(spans_df, [], end)) == list(
        enumerate([10**15 - 10**12, 10**12 - 5, 3, end - 10**15 + 2])
    )


@pytest.mark.parametrize("gap", [0, 3])
def test_intervals_merge_when_adjacent_or_within_gap(spark, spans, gap):
    edges = [
        (a, b)
        for a in spans
        for b in spans
        if a[1] == b[1] and a[2] <= b[2] <= a[3] + gap
    ]
    expected = {
        s[0]: min(t[2] for t in component)
        for component in brute_force.connected_components(edges)
        for s in component
    }
    merged_df = intervals.with_range_start(
        _make_spans_dataframe(spark, spans), ["key"], "first", "last", gap
    )
    assert dict(to_sorted_tuples(merged_df, "number", "range_start")) == expected


def test_overlap_peaks_count_intervals_from_earlier_slots(spark, spans):
    spans = [span for span in spans if span[2] < span[3]]
    slots = defaultdict(list)
    for _, key, start, _ in spans:
        concurrency = sum(
            other_key == key and low <= start < high
            for _, other_key, low, high in spans
        )
        slots[key, start // 8].append((concurrency, -start))
    expected = sorted(
        (*slot, len(starts), max(starts)[0], -max(starts)[1])
        for slot, starts in slots.items()
    )
    assert (
        to_sorted_tuples(
            intervals.overlap_peaks(
                _make_spans_dataframe(spark, spans), ["key"], "first", "last", 8
            )
        )
        == expected
    )


def test_find_roots_handles_long_chains_and_cycles(either_spark):
    parents = {node: node - 1 for node in range(1, 40)} | {
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        200: 200,
    }
    roots = graphs.find_roots(
        either_spark.createDataFrame(
            list(parents.items()), "node bigint, parent bigint"
        )
    )
    assert to_sorted_tuples(roots.rows) == [
        (node, 0, node) if node < 100 else (node, None, None)
        for node in sorted(parents)
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    expected = {
        node: min(component)
        for component in brute_force.connected_components(edges)
        for node in component - {min(component)}
    }
    components = graphs.find_connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint"), "one", "other"
    )
    assert to_sorted_tuples(components.rows) == sorted(expected.items())


@pytest.mark.parametrize("block_states", [markov.STATES_PER_BLOCK, 1])
def test_hitting_probabilities_with_cycles_closed_classes_and_terminal_states(
    spark, block_states
):
    transitions = [
        ("a", "b"),
        ("a", "a"),
        ("a", "trap"),
        ("b", "a"),
        ("trap", "pit"),
        ("pit", "trap"),
        ("goal", "a"),
    ]
    transitions += [("b", "goal")] * 600 + [("b", "exit")] * 400
    grouped = spark.createDataFrame(
        transitions, "state string, next_state string"
    ).groupBy("state", "next_state")
    probabilities_df = markov.compute_hitting_probabilities(
        grouped.agg(F.count("*").alias("weight")), "goal", block_states
    )
    expected = brute_force.reach_probabilities(transitions, "goal")
    assert dict(probabilities_df.collect()) == pytest.approx(
        {"a": expected["a"], "b": expected["b"]}, abs=1e-11
    )


def _reach_probabilities_and_passes(spark, monkeypatch, transitions):
    calls, original_pivots = [], markov._pivots
    monkeypatch.setattr(
        markov,
        "_pivots",
        lambda *args, **kwargs: calls.append(1) or original_pivots(*args, **kwargs),
    )
    grouped = spark.createDataFrame(
        transitions, "state string, next_state string"
    ).groupBy("state", "next_state")
    return dict(
        markov.compute_hitting_probabilities(
            grouped.agg(F.count("*").alias("weight")), "goal"
        ).collect()
    ), len(calls)


def test_long_markov_chain_is_solved_in_few_passes(spark, monkeypatch):
    states = [*map(str, range(3000)), "goal"]
    transitions = [
        (states[n], states[n + step]) for n in range(1, 3000) for step in (-1, 1)
    ]
    probabilities, num_passes = _reach_probabilities_and_passes(
        spark, monkeypatch, transitions
    )
    assert probabilities == pytest.approx(
        {str(n): n / 3000 for n in range(1, 3000)}, abs=1e-9
    )
    assert num_passes <= 6


def test_large_page_graph_is_solved_in_few_passes(spark, monkeypatch):
    rng = Random(5)
    transitions = [
        (f"p{n}", dst)
        for n in range(5000)
        for dst in ("exit", f"p{n % 50}", f"p{rng.randrange(5000)}")
    ]
    transitions += [(f"p{n}", "goal") for n in range(0, 5000, 7)]
    probabilities, num_passes = _reach_probabilities_and_passes(
        spark, monkeypatch, transitions
    )
    expected = brute_force.reach_probabilities(transitions, "goal", steps=120)
    assert probabilities == pytest.approx(
        {page: p for page, p in expected.items() if p and page != "goal"}, abs=1e-11
    )
    assert num_passes <= 6


def test_scd2_upsert_closes_open_version_and_propagates_late_data(spark):
    def upsert(target_df, day, amount):
        updates_df = spark.createDataFrame(
            [(1001, day, amount)], "uid int, start_time string, paid bigint"
        )
        return timelines.upsert_scd2_history(
            target_df, updates_df, ["uid"], "paid", day
        )

    versions = [
        (1001, "2024-01-01", "2024-01-03", 100),
        (1001, "2024-01-03", timelines.OPEN_END_DATE, 200),
    ]
    history_df = spark.createDataFrame(
        versions, "uid int, start_time string, end_time string, paid bigint"
    )
    merged_df = upsert(history_df, "2024-01-04", 50)
    assert to_sorted_tuples(merged_df, "end_time", "paid") == [
        ("2024-01-03", 100),
        ("2024-01-04", 200),
        (timelines.OPEN_END_DATE, 250),
    ]
    assert to_sorted_tuples(upsert(merged_df, "2024-01-04", 50)) == to_sorted_tuples(
        merged_df
    )
    assert [
        paid for *_, paid in to_sorted_tuples(upsert(merged_df, "2024-01-02", 7))
    ] == [100, 107, 207, 257]
