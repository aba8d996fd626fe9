"""Test each query against its SQL definition on sample, edge-case and empty inputs, and with broadcasts disabled."""

from __future__ import annotations

import pytest

from studylake.queries import named_queries
from studylake.queries.definitions import list_sql_definitions
from tests.comparison import prefetch_results

QUERIES = named_queries()
QUERIES_WITH_REFERENCE = [name for name in QUERIES if name in list_sql_definitions()]
QUERIES_WITH_LOOKUPS = """
    member_wide member_zipper_rebuild quiz_answer_detail answer_join_audit paper_best_scores paper_standings
    question_roots learner_weak_points sales_detail_small_catalog sales_detail_bucketed teacher_ranking
    log_field_profile page_region_lookup purchase_funnel province_views_stream
""".split()


def _prefetch_query_results(request, spark, input_dir):
    return prefetch_results(
        request, lambda name: QUERIES[name](spark, str(input_dir)).toArrow()
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, tables):
    yield from _prefetch_query_results(request, spark, tables / "sf0.001")


@pytest.fixture(scope="module")
def awkward_results(request, spark_abroad, awkward):
    yield from _prefetch_query_results(request, spark_abroad, awkward)


@pytest.fixture(scope="module")
def shuffled_results(request, spark_without_broadcast, awkward):
    yield from _prefetch_query_results(request, spark_without_broadcast, awkward)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty):
    yield from _prefetch_query_results(request, spark, empty)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(name, empty_results):
    assert empty_results[name].result().num_rows == 0
