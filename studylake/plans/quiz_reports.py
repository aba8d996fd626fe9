"""Reports on the wide answer table. Rows are not deduplicated, so duplicates from join fan-out are counted."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions.labels import score_segment
from studylake.functions.ratios import rounded_ratio
from studylake.operators.tallies import count_where, weighted_sum, tallies
from studylake.operators.ties import top_n_with_ties
from studylake.plans.quiz_catalog import SNAPSHOT_KEY

# The threshold is exclusive: a score equal to the pass mark fails.
PASS_MARK = 60
SCORE_RANK_LIMIT = 3
HIERARCHY = ("dn", "businessid", "majorid", "courseid", "chapterid")
ROLLUP_COLUMNS = (*HIERARCHY[1:], "userid", "score")

_PAPER_COLUMNS = ("paperviewid", "paperviewname")
_PAPER_SCORE_COLUMNS = (*_PAPER_COLUMNS, "score")
_QUESTION_RESULT_COLUMNS = ("questionid", "user_question_answer")
_SCORE_DETAIL_COLUMNS = (
    "userid",
    *_PAPER_COLUMNS,
    *"chaptername pointname sitecoursename coursename majorname shortname papername score".split(),
)
_LEARNERS_PER_PART_BITS = 12


def _sum_time_spent() -> Column:
    return F.sum(F.col("spendtime").cast("decimal(30,0)"))


def averages(detail: DataFrame) -> DataFrame:
    """Compute the mean score and mean time spent per paper and day, rounded half up from the exact means."""
    score_count = count_where(detail, "score IS NOT NULL")
    means = detail.groupBy(*_PAPER_COLUMNS, *SNAPSHOT_KEY).agg(
        rounded_ratio(weighted_sum(detail, "score"), score_count, "decimal(4,1)").alias(
            "avgscore"
        ),
        rounded_ratio(_sum_time_spent(), count_where(detail), "decimal(10,1)").alias(
            "avgspendtime"
        ),
    )
    return means.select(*_PAPER_COLUMNS, "avgscore", "avgspendtime", *SNAPSHOT_KEY)


def score_range(detail: DataFrame) -> DataFrame:
    """Compute the maximum and minimum score per paper and day."""
    ranges = detail.groupBy(*_PAPER_COLUMNS, *SNAPSHOT_KEY).agg(
        F.max("score").alias("maxscore"), F.min("score").alias("minscore")
    )
    return ranges.select(*_PAPER_COLUMNS, "maxscore", "minscore", *SNAPSHOT_KEY)


def extreme_scores(
    detail: DataFrame,
    *,
    highest: bool,
    limit: int = SCORE_RANK_LIMIT,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return the answers with the highest or lowest distinct scores per paper and day across sites, including ties.

    Passing ``tally``, the answer counts pre-aggregated by paper and score, avoids one of the two scans of ``detail``.
    """
    answers = detail.select(*_SCORE_DETAIL_COLUMNS, *SNAPSHOT_KEY)
    ranked = top_n_with_ties(
        answers, ["dt", "paperviewid"], "score", limit, highest=highest, tally=tally
    )
    return ranked.select(*_SCORE_DETAIL_COLUMNS, "rk", *SNAPSHOT_KEY)


def _concat_sorted_user_ids(sort_key: str, text_expr: str) -> Column:
    return F.expr(
        f"array_join(sort_array(collect_list(struct({sort_key}, {text_expr} AS text))).text, ',') AS userids"
    )


def score_segment_parts(detail: DataFrame) -> DataFrame:
    """Build the user id lists of :func:`score_segments` in numbered parts of at most 4,096 distinct learners."""
    segment_key = [*_PAPER_COLUMNS, "score_segment", *SNAPSHOT_KEY]
    answer_counts = (
        detail.withColumn("score_segment", score_segment("score"))
        .groupBy(*segment_key, "userid")
        .count()
    )
    return answer_counts.groupBy(
        *segment_key, F.shiftright("userid", _LEARNERS_PER_PART_BITS).alias("part")
    ).agg(
        _concat_sorted_user_ids(
            "userid", "concat(repeat(concat(userid, ','), count - 1), userid)"
        )
    )


def score_segments(detail: DataFrame) -> DataFrame:
    """List the user ids per paper, day and score segment, ascending and comma-separated, including duplicates.

    Uses two-stage aggregation: counting, sorting and formatting are distributed across the parts. Only the final
    concatenation into the single value the report requires runs in one task for each segment.
    """
    grouped = score_segment_parts(detail).groupBy(
        *_PAPER_COLUMNS, "score_segment", *SNAPSHOT_KEY
    )
    return grouped.agg(_concat_sorted_user_ids("part", "userids")).select(
        *_PAPER_COLUMNS, "score_segment", "userids", *SNAPSHOT_KEY
    )


def _binary_outcome_rate(
    detail: DataFrame,
    keys: tuple[str, ...],
    conditions: dict[str, str],
    numerator: str,
    keep_all: bool,
) -> DataFrame:
    """Count the rows matching each of two ``conditions`` and compute the ``numerator`` count's share, in one pass."""
    count_a, count_b = conditions
    counts = detail.groupBy(*keys, *SNAPSHOT_KEY).agg(
        *[
            count_where(detail, condition).alias(name)
            for name, condition in conditions.items()
        ]
    )
    filtered = counts.filter(
        f"{count_a} + {count_b} > 0" if keep_all else f"{count_a} > 0 AND {count_b} > 0"
    )
    rate = rounded_ratio(
        F.col(numerator), F.col(count_a) + F.col(count_b), "decimal(4,2)"
    )
    return filtered.select(*keys, count_a, count_b, rate.alias("rate"), *SNAPSHOT_KEY)


def pass_rate(detail: DataFrame, keep_all: bool = False) -> DataFrame:
    """Compute fails, passes and pass rate per paper and day. ``keep_all`` includes papers with only one outcome."""
    conditions = {
        "unpasscount": f"score BETWEEN 0 AND {PASS_MARK}",
        "passcount": f"score > {PASS_MARK}",
    }
    return _binary_outcome_rate(
        detail, _PAPER_COLUMNS, conditions, "passcount", keep_all
    )


def error_rate(detail: DataFrame, keep_all: bool = False) -> DataFrame:
    """Compute incorrect and correct counts and error rate per question and day. See :func:`pass_rate` for ``keep_all``."""
    conditions = {
        "errcount": "user_question_answer = 0",
        "rightcount": "user_question_answer = 1",
    }
    return _binary_outcome_rate(
        detail, ("questionid",), conditions, "errcount", keep_all
    )


def hierarchy_rollup(detail: DataFrame) -> DataFrame:
    """Roll up answer count, exact distinct learners, mean score and pass rate at every level from site to chapter."""
    learner_stats = detail.groupBy(*HIERARCHY, "userid").agg(
        F.count("*").alias("answers"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scores"),
        F.count_if(F.col("score") > PASS_MARK).alias("passes"),
        F.count_if(F.col("score") >= 0).alias("graded"),
    )
    grouping_sets = [HIERARCHY[:depth] for depth in range(1, len(HIERARCHY) + 1)]
    rollup = learner_stats.groupingSets(grouping_sets, *HIERARCHY).agg(
        (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("answers").alias("answers"),
        F.count_distinct("userid").alias("learners"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("scores")).alias(
            "mean_score"
        ),
        F.try_divide(F.sum("passes"), F.sum("graded")).alias("pass_rate"),
    )
    return rollup.select(
        "depth", *HIERARCHY, "answers", "learners", "mean_score", "pass_rate"
    )


class Report(NamedTuple):
    """A daily report definition: its builder, input columns and number of passes over the wide answer table.

    The first pass can instead read counts pre-aggregated by day, site and the ``counted_by`` columns.
    """

    build: Callable[..., DataFrame]
    columns: tuple[str, ...]
    passes: int = 1
    counted_by: tuple[str, ...] = ()


DAILY_REPORTS = {
    "paper_averages": Report(
        averages, (*_PAPER_SCORE_COLUMNS, "spendtime"), counted_by=_PAPER_SCORE_COLUMNS
    ),
    "paper_score_range": Report(
        score_range, _PAPER_SCORE_COLUMNS, counted_by=_PAPER_SCORE_COLUMNS
    ),
    "paper_best_scores": Report(
        partial(extreme_scores, highest=True),
        _SCORE_DETAIL_COLUMNS,
        2,
        _PAPER_SCORE_COLUMNS,
    ),
    "paper_worst_scores": Report(
        partial(extreme_scores, highest=False),
        _SCORE_DETAIL_COLUMNS,
        2,
        _PAPER_SCORE_COLUMNS,
    ),
    "paper_score_segments": Report(
        score_segments, (*_PAPER_COLUMNS, "score", "userid")
    ),
    "paper_pass_rate": Report(
        pass_rate, _PAPER_SCORE_COLUMNS, counted_by=_PAPER_SCORE_COLUMNS
    ),
    "question_error_rate": Report(
        error_rate, _QUESTION_RESULT_COLUMNS, counted_by=_QUESTION_RESULT_COLUMNS
    ),
}
REPORTS = DAILY_REPORTS | {
    "paper_score_segment_parts": Report(
        score_segment_parts, (*_PAPER_COLUMNS, "score", "userid")
    )
}


@contextmanager
def reports_together(
    detail: DataFrame, names: Iterable[str]
) -> Iterator[dict[str, DataFrame]]:
    """Yield the named reports for use within a ``with`` block. Reports that count answers share one pre-aggregation pass."""
    reports = {name: REPORTS[name] for name in names}
    group_keys = [report.counted_by for report in reports.values() if report.counted_by]

    def build_report(report: Report, tally: DataFrame | None = None) -> DataFrame:
        answers = detail.select(*report.columns, *SNAPSHOT_KEY)
        if tally is None:
            return report.build(answers)
        return (
            report.build(tally)
            if report.passes == 1
            else report.build(answers, tally=tally)
        )

    if len(group_keys) < 2:
        yield {name: build_report(report) for name, report in reports.items()}
        return
    grouping_sets = list(dict.fromkeys(group_keys))
    with tallies(
        detail,
        [(*keys, *SNAPSHOT_KEY) for keys in grouping_sets],
        spendtime=_sum_time_spent(),
    ) as aggregates:
        aggregates_by_keys = dict(zip(grouping_sets, aggregates))
        yield {
            name: build_report(report, aggregates_by_keys.get(report.counted_by))
            for name, report in reports.items()
        }
