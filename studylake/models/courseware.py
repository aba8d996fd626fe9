"""Recommend courseware based on its popularity among similar learners.

Learners are grouped by primary subject. Each group's courseware is ranked by how many members played it, and a learner
is recommended the top items they haven't played. If the group has too few, the remaining slots are filled from the
global popularity ranking. No user-user or item-item pairs are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import lookup_join
from studylake.operators.ranking import first_row_per_group, top_n_per_group
from studylake.sources.messages import plays
from studylake.storage.location import Location
from studylake.storage.scratch import materialize, materialize_with_metric
from studylake.storage.versioned import VersionedTable

NUM_RECOMMENDATIONS = 5
_USER_ITEM_KEY = ["uid", "cwareid"]
# A popularity ranking is either per subject (fallback 0) or global (fallback 1).
_POPULARITY_KEY = ["fallback", "chart_subject"]
_POPULARITY_STACK_SQL = "stack(2, 0, subjectid, 1, 0L) AS (fallback, chart_subject)"


def recommend(play_counts: DataFrame, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return recommendations (``uid``, ``rk``, ``cwareid``) from ``plays`` per ``uid``, ``cwareid`` and ``subjectid``."""
    interactions = materialize(
        play_counts.groupBy(*_USER_ITEM_KEY).agg(
            F.expr("max_by(subjectid, struct(plays, subjectid)) AS subjectid")
        )
    )
    # Down-weight popular courseware, since it says little about a learner's preferences.
    item_weights = interactions.groupBy("cwareid").agg(
        (1 / F.sqrt(F.count("*"))).cast("decimal(8,7)").alias("vote")
    )
    by_learner_subject = lookup_join(interactions, item_weights, ["cwareid"]).groupBy(
        "uid", "subjectid"
    )
    learners, max_seen_items = materialize_with_metric(
        by_learner_subject.agg(
            F.sum("vote").alias("votes"), F.count("*").alias("known")
        )
        .groupBy("uid")
        .agg(
            F.expr("max_by(subjectid, struct(votes, subjectid)) AS subjectid"),
            F.sum("known").alias("known"),
        ),
        F.max("known"),
    )
    group_items = (
        interactions.drop("subjectid")
        .join(learners, "uid")
        .selectExpr("cwareid", _POPULARITY_STACK_SQL)
    )
    # For a learner who has played k items, the best unseen items are within the first k + top_n ranks.
    popularity = group_items.groupBy(*_POPULARITY_KEY, "cwareid").count()
    rankings = top_n_per_group(
        popularity,
        _POPULARITY_KEY,
        [F.desc("count"), "cwareid"],
        max_seen_items + top_n,
        "place",
    ).drop("count")
    rankings = rankings.withColumn("place", F.col("place").cast("bigint"))
    candidate_ranks = learners.selectExpr(
        "uid", "known", _POPULARITY_STACK_SQL
    ).selectExpr(
        "uid", *_POPULARITY_KEY, f"explode(sequence(1L, known + {top_n})) AS place"
    )
    unseen = lookup_join(candidate_ranks, rankings, [*_POPULARITY_KEY, "place"]).join(
        interactions, _USER_ITEM_KEY, "left_anti"
    )
    order_by = ["fallback", "place"]
    return top_n_per_group(
        first_row_per_group(unseen, _USER_ITEM_KEY, order_by),
        ["uid"],
        order_by,
        top_n,
        "rk",
    ).select("uid", "rk", "cwareid")


def hit_rate(
    recommendations: DataFrame, training: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Return one row with the number of eligible learners, the number of hits and the hit rate.

    A learner is eligible if they have recommendations and, in ``held_out``, played an item that appears in
    ``training`` but was new to them. They count as a hit if any such item was recommended to them.
    """
    known_item_plays = lookup_join(
        held_out.select(*_USER_ITEM_KEY),
        training.select("cwareid").distinct(),
        ["cwareid"],
        "left_semi",
    )
    eligible_plays = known_item_plays.join(training, _USER_ITEM_KEY, "left_anti").join(
        recommendations, "uid", "left_semi"
    )
    learners = (
        eligible_plays.join(recommendations, _USER_ITEM_KEY, "left")
        .groupBy("uid")
        .agg((F.count("rk") > 0).alias("is_hit"))
    )
    return learners.selectExpr(
        "count(*) AS learners",
        "count_if(is_hit) AS hits",
        "avg(int(is_hit)) AS hit_rate",
    )


class CoursewareModel:
    """Persisted recommendations and their hit rate on the held-out day."""

    def __init__(self, model_dir: Location):
        self.recommendations = VersionedTable(
            model_dir / "recommendations", "uid bigint, rk int, cwareid bigint"
        )
        self.quality = VersionedTable(
            model_dir / "quality", "learners bigint, hits bigint, hit_rate double"
        )


def recommend_before_latest_day(
    messages: DataFrame, model: CoursewareModel
) -> DataFrame:
    """Hold out the latest day, recommend from the rest, save the holdout hit rate, and return the recommendations."""
    day = F.unix_date(F.to_date("arrived_at")).alias("day")
    daily_plays = plays(messages, *_USER_ITEM_KEY, "subjectid", "arrived_at").groupBy(
        *_USER_ITEM_KEY, "subjectid", day
    )
    play_counts, latest_day = materialize_with_metric(
        daily_plays.agg(F.count("*").alias("plays")), F.max("day")
    )
    training = play_counts.filter(F.col("day") < latest_day)
    held_out = play_counts.filter(F.col("day") == latest_day)
    model.recommendations.replace(recommend(training))
    model.quality.replace(hit_rate(model.recommendations.read(), training, held_out))
    return model.recommendations.read()
