"""Exam analytics over the full answer history: learner rankings, quantiles and question quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.operators.graphs import find_roots
from studylake.operators.joins import Lookup, lookup_join
from studylake.operators.ranking import first_row_per_group
from studylake.operators.ties import with_rank_and_percentile
from studylake.plans.quiz_catalog import SNAPSHOT_KEY
from studylake.sources.logs import RecordSource
from studylake.storage.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def read_graded_answers(source: RecordSource, *columns: str) -> DataFrame:
    """Read the answers that have a non-null site and are graded correct (1) or incorrect (0)."""
    answers = source.records(
        "answer", "dn", "userid", "questionid", "question_answer", *columns
    )
    return answers.filter("dn IS NOT NULL AND question_answer IN (0, 1)")


def count_attempts(answers: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``answers`` and ``right_answers`` per site, learner, question and any ``extra_keys``."""
    return answers.groupBy("dn", "userid", "questionid", *extra_keys).agg(
        F.count("*").alias("answers"), F.sum("question_answer").alias("right_answers")
    )


def _read_scored_answers(source: RecordSource, *columns: str) -> DataFrame:
    answers = source.records("answer", "dn", "paperviewid", "score", *columns)
    return answers.filter("dn IS NOT NULL AND score IS NOT NULL")


def rank_learners_by_paper(source: RecordSource) -> DataFrame:
    """Compute each learner's total score, rank and percentile per paper, using the latest answer to each question."""
    learner_key = ["dn", "paperviewid", "userid"]
    answers = _read_scored_answers(source, "userid", "questionid", "lasttime")
    totals = (
        first_row_per_group(
            answers, [*learner_key, "questionid"], [F.desc("lasttime"), F.desc("score")]
        )
        .groupBy(*learner_key)
        .agg(F.count("*").alias("questions"), F.sum("score").alias("total_score"))
    )
    ranked = with_rank_and_percentile(
        materialize(totals), ["dn", "paperviewid"], "total_score"
    )
    return ranked.select(*learner_key, "questions", "total_score", "rk", "beats")


def estimate_paper_quantiles(source: RecordSource) -> DataFrame:
    """Estimate each paper's score quartiles and p50/p95 time spent, using mergeable quantile sketches."""
    quantiles = (
        _read_scored_answers(source, "spendtime")
        .groupBy("dn", "paperviewid")
        .agg(
            F.count("*").alias("answers"),
            F.percentile_approx("score", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(
                "scores"
            ),
            F.percentile_approx("spendtime", [0.5, 0.95], QUANTILE_ACCURACY).alias(
                "times"
            ),
        )
    )
    score_exprs = [
        f"scores[{i}] AS score_p{percentile}"
        for i, percentile in enumerate((25, 50, 75))
    ]
    time_exprs = [
        f"times[{i}] AS spendtime_p{percentile}"
        for i, percentile in enumerate((50, 95))
    ]
    return quantiles.selectExpr(
        "dn", "paperviewid", "answers", *score_exprs, *time_exprs
    )


def compute_item_discrimination(source: RecordSource) -> DataFrame:
    """Compute each question's item-rest correlation: correctness versus the learner's accuracy on all other questions.

    Answers are pre-aggregated by learner and question, so each learner's window partition has one row per question.
    """
    learner_window = Window.partitionBy("dn", "userid")
    rest_rate = F.try_divide(
        F.sum("right_answers").over(learner_window) - F.col("right_answers"),
        F.sum("answers").over(learner_window) - F.col("answers"),
    )
    # Centring the rates leaves the correlation unchanged but reduces precision loss in the variance.
    attempts = (
        count_attempts(read_graded_answers(source))
        .withColumn("rest", rest_rate - 0.5)
        .filter("rest IS NOT NULL")
    )
    moments = attempts.groupBy("dn", "questionid").agg(
        F.sum("answers").alias("total"),
        F.expr("sum(right_answers) / sum(answers) AS right_rate"),
        F.expr("sum(answers * rest) / sum(answers) AS rest_mean"),
        F.expr("sum(answers * rest * rest) / sum(answers) AS rest_square"),
        F.expr("sum(right_answers * rest) / sum(answers) AS product"),
        F.expr("min(rest) < max(rest) AS rest_varies"),
    )
    correlation = F.expr(
        """CASE WHEN rest_varies THEN try_divide(
               product - right_rate * rest_mean,
               sqrt(right_rate * (1 - right_rate) * greatest(rest_square - rest_mean * rest_mean, 0))) END"""
    )
    return moments.withColumn("r", correlation).selectExpr(
        "dn",
        "questionid",
        "total AS answers",
        "right_rate",
        "CASE WHEN abs(r) <= 1e-9 THEN 0D WHEN abs(r) > 1 THEN sign(r) ELSE r END AS discrimination",
    )


def resolve_question_families(source: RecordSource) -> DataFrame:
    """Resolve each question's root and depth in the hierarchy, with the total answer count for the root's tree."""
    question_key = [*SNAPSHOT_KEY, "questionid"]
    question_records = source.records("question", *question_key, "parentid").dropna(
        subset=SNAPSHOT_KEY
    )
    questions = Lookup.of(
        question_records.groupBy(*question_key).agg(F.max("parentid").alias("parent"))
    )
    children = questions.rows.filter("parent <> 0").withColumnRenamed(
        "questionid", "node"
    )
    edges = questions.select(*SNAPSHOT_KEY, parent="questionid").join_to(
        children, [*SNAPSHOT_KEY, "parent"], "left_semi"
    )
    roots = find_roots(edges, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, "node", "root", "depth", questionid="node"
    )
    hierarchy = roots.join_to(questions.rows, question_key, "left").selectExpr(
        *question_key,
        "if(node IS NULL, questionid, root) AS root_id",
        "CAST(if(node IS NULL, 0, depth) AS INT) AS depth",
    )
    answer_counts = (
        source.records("answer", *question_key).groupBy(*question_key).count()
    )
    family_totals = (
        hierarchy.join(answer_counts, question_key, "left")
        .groupBy(*SNAPSHOT_KEY, "root_id")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("family_answers"))
    )
    return lookup_join(
        hierarchy, family_totals, [*SNAPSHOT_KEY, "root_id"], "left"
    ).select(*question_key, "root_id", "depth", "family_answers")
