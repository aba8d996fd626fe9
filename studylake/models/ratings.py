"""Rate learners and questions against each other with the Bradley-Terry model.

Each answer is a pairwise comparison that the learner wins by answering correctly. Ratings are updated with the
minorization-maximization step of Hunter (2004), using one win and one loss against a rating of 1 as the prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import Lookup
from studylake.plans.exams import count_attempts, read_graded_answers
from studylake.sources.logs import RecordSource
from studylake.storage.scratch import materialize

NUM_ITERATIONS = 10
_SIDES = {
    "learner": ("userid", "right_answers"),
    "question": ("questionid", "answers - right_answers"),
}


def _update_ratings(
    answer_counts: DataFrame, ratings: dict[str, Lookup], kind: str
) -> Lookup:
    """Compute new ratings for one side (learners or questions). A side without ratings yet defaults to 1."""
    with_ratings = answer_counts.withColumns(
        {side: F.lit(1.0) for side in _SIDES if side not in ratings}
    )
    for side, lookup in ratings.items():
        join_keys = ["dn", _SIDES[side][0]]
        with_ratings = lookup.select(*join_keys, **{side: "rating"}).join_to(
            with_ratings, join_keys, stored=answer_counts
        )
    id_col, wins_expr = _SIDES[kind]
    return Lookup.of(
        with_ratings.groupBy("dn", id_col).agg(
            F.expr("sum(answers) AS answers"),
            F.expr(f"sum({wins_expr}) AS wins"),
            F.expr(
                f"(1 + sum({wins_expr})) / (2 / (max({kind}) + 1) + sum(answers / (learner + question))) AS rating"
            ),
        )
    )


def fit_ratings(
    source: RecordSource, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return the answer count, win count and rating of every learner and question, per site.

    Each iteration updates all learners and then all questions, using answer counts per learner and question.
    """
    answer_counts = materialize(count_attempts(read_graded_answers(source)))
    ratings: dict[str, Lookup] = {}
    for _ in range(num_iterations):
        for kind in _SIDES:
            ratings[kind] = _update_ratings(answer_counts, ratings, kind)
    learners, questions = (
        ratings[kind].rows.selectExpr(
            "dn",
            f"'{kind}' AS kind",
            f"{id_col} AS entity_id",
            "answers",
            "wins",
            "rating",
        )
        for kind, (id_col, _) in _SIDES.items()
    )
    return learners.unionByName(questions)
