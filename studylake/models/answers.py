"""Predict whether a learner will answer a question correctly.

As in the Rasch model, the log-odds are the sum of an intercept, a question effect and a learner effect. Effects are
shrunk towards 0 and default to 0 for unseen learners and questions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import day_date
from studylake.models.quality import (
    QUALITY_SCHEMA,
    chance,
    hold_out_latest_day,
    evaluate_predictions,
)
from studylake.operators.joins import Lookup
from studylake.plans.exams import count_attempts, read_graded_answers
from studylake.sources.logs import RecordSource
from studylake.storage.location import Location
from studylake.storage.versioned import VersionedTable

# Precision of the normal prior on each effect.
SHRINKAGE = 1.5
_LEARNER_QUESTION_KEY = ("dn", "userid", "questionid")


class AnswerModel:
    """Persisted model: the intercept, question and learner effect tables, and the latest evaluation metrics."""

    def __init__(self, model_dir: Location):
        self.base = VersionedTable(model_dir / "base", "logit double")
        self.effects = {
            entity: VersionedTable(
                model_dir / f"effects_by_{entity}",
                f"dn string, {entity} bigint, effect double",
            )
            for entity in ("questionid", "userid")
        }
        self.quality = VersionedTable(model_dir / "quality", QUALITY_SCHEMA)

    def train(self, counts: DataFrame, base_rate: float) -> None:
        """Fit and save the model from correct (``hits``) and incorrect (``misses``) counts per learner and question.

        Question effects are fitted first, then learner effects, each with one Newton step on the remaining residuals.
        """
        intercept = log(base_rate / (1 - base_rate))
        self.base.replace(
            counts.sparkSession.range(1, numPartitions=1).select(
                F.lit(intercept).alias("logit")
            )
        )
        df = counts.withColumn("logit", F.lit(intercept))
        n_answers = F.expr("hits + misses")
        p_correct = chance(F.col("logit"))
        residual = F.sum(F.col("hits") - n_answers * p_correct)
        fisher_information = F.sum(n_answers * p_correct * (1 - p_correct))
        effect = (residual / (fisher_information + SHRINKAGE)).alias("effect")
        self.effects["questionid"].replace(df.groupBy("dn", "questionid").agg(effect))
        self.effects["userid"].replace(
            self._add_effect(df, "questionid").groupBy("dn", "userid").agg(effect)
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``p_right`` to rows with ``dn``, ``userid`` and ``questionid`` using the saved model."""
        df = pairs.withColumn("logit", F.lit(self.base.read().first().logit))
        for entity in self.effects:
            df = self._add_effect(df, entity)
        return df.select(*pairs.columns, chance(F.col("logit")).alias("p_right"))

    def _add_effect(self, df: DataFrame, entity: str) -> DataFrame:
        joined = Lookup.of_stored(self.effects[entity].read()).join_to(
            df, ["dn", entity], "left"
        )
        return joined.withColumn("logit", F.expr("logit + coalesce(effect, 0)")).drop(
            "effect"
        )


def predict_latest_day(source: RecordSource, model: AnswerModel) -> DataFrame:
    """Hold out the latest day, train on the rest, save the holdout metrics, and return the holdout predictions."""
    counts = count_attempts(
        read_graded_answers(source, "dt").filter(day_date().isNotNull()), "dt"
    )
    split = hold_out_latest_day(
        counts.selectExpr(
            "dt",
            *_LEARNER_QUESTION_KEY,
            "right_answers AS hits",
            "answers - right_answers AS misses",
        )
    )
    model.train(split.training, split.base_rate)
    predictions = model.predict(split.test)
    model.quality.replace(evaluate_predictions(predictions, "p_right", split.base_rate))
    return predictions.select(*_LEARNER_QUESTION_KEY, "p_right")
