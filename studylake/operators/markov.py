"""Compute Markov chain hitting probabilities from transition counts by state elimination.

A state is eliminated by redirecting its incoming transitions to its successors. Each iteration eliminates all states
with a lower degree than their neighbours, plus one block of the lowest-degree states overall. The former shrinks
chains and trees by a third per iteration, and the latter makes progress on densely connected states. The result is
exact, so no convergence check is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.operators.joins import Lookup, lookup_join
from studylake.storage.scratch import materialize, materialize_with_metric

# Task sizing: the number of states eliminated together and of incoming transitions redirected.
STATES_PER_BLOCK = 512
_TRANSITIONS_PER_TASK = 100_000
_TRANSITION_SCHEMA = "state string, next_state string, share double, is_exit boolean"


def compute_hitting_probabilities(
    transitions: DataFrame, target: str, block_states: int = STATES_PER_BLOCK
) -> DataFrame:
    """Return the hitting probability ``chance`` of each non-target ``state`` that can reach the target.

    ``transitions`` has one row per ``state`` and ``next_state`` with a positive ``weight``. The target and states with
    no outgoing transitions are absorbing. Self-loops are dropped because they don't affect the result.
    """
    probabilities = (
        transitions.sparkSession.range(1, numPartitions=1)
        .select(F.lit(target), F.lit(1.0))
        .toDF("state", "chance")
    )
    for exits in reversed(list(eliminate_states(transitions, target, block_states))):
        solved = Lookup.of_stored(probabilities).select("chance", next_state="state")
        by_state = solved.join_to(exits, ["next_state"], stored=exits).groupBy("state")
        probabilities = probabilities.unionByName(
            materialize(
                by_state.agg(F.expr("least(sum(share * chance), 1D) AS chance"))
            )
        )
    return probabilities.where(F.col("state") != target)


def eliminate_states(
    transitions: DataFrame, target: str, block_states: int = STATES_PER_BLOCK
) -> Iterator[DataFrame]:
    """Yield, per iteration, the exit probability ``share`` from each eliminated ``state`` to each ``next_state``."""
    transitions = transitions.where(
        (F.col("state") != target) & (F.col("state") != F.col("next_state"))
    )
    totals = transitions.groupBy("state").agg(F.sum("weight").alias("total"))
    normalized = lookup_join(transitions, totals, ["state"]).selectExpr(
        "state", "next_state", "weight / total AS share"
    )
    remaining, num_transitions = materialize_with_metric(normalized, F.count("*"))
    while num_transitions:
        pivots = _pivots(
            remaining, target, block_states, blocks=ceil(num_transitions / block_states)
        )
        with_src_block = pivots.join_to(remaining, ["state"], "left", stored=remaining)
        from_non_pivots = with_src_block.where("block IS NULL").select(
            *remaining.columns
        )
        with_dst_block = pivots.select("block", "tasks", next_state="state").join_to(
            from_non_pivots, ["next_state"], "left", stored=remaining
        )
        outgoing = with_src_block.selectExpr(
            "*", "true AS is_own", "explode(sequence(0L, tasks - 1)) AS task"
        )
        incoming = with_dst_block.where("block IS NOT NULL")
        incoming = incoming.selectExpr(
            "*", "false AS is_own", "pmod(hash(state), tasks) AS task"
        )
        redirected = (
            outgoing.unionByName(incoming)
            .groupBy("block", "task")
            .applyInPandas(_eliminate_block, _TRANSITION_SCHEMA)
        )
        unchanged = with_dst_block.where("block IS NULL").selectExpr(
            *remaining.columns, "false AS is_exit"
        )
        by_edge = redirected.unionByName(unchanged).groupBy(
            "state", "next_state", "is_exit"
        )
        merged = by_edge.agg(F.sum("share").alias("share"))
        materialized_df, num_transitions = materialize_with_metric(
            merged, F.count_if(~F.col("is_exit"))
        )
        remaining = materialized_df.where("NOT is_exit").drop("is_exit")
        yield materialized_df.where("is_exit").drop("is_exit")


def _pivots(
    transitions: DataFrame, target: str, block_states: int, blocks: int
) -> Lookup:
    """Select the next states to eliminate, with their ``block`` and its ``tasks``. No transition links two blocks."""
    endpoints = transitions.selectExpr(
        "explode(array(state, next_state)) AS state"
    ).where(F.col("state") != target)
    rank_sql = "(count, xxhash64(state) AS lot, state) AS rank"
    ranks = Lookup.of(endpoints.groupBy("state").count().selectExpr("state", rank_sql))
    edges = ranks.join_to(
        transitions.where("state <> next_state"), ["state"], stored=transitions
    )
    edges = ranks.select(next_state="state", next_rank="rank").join_to(
        edges, ["next_state"], stored=transitions
    )
    excluded = edges.selectExpr("greatest(rank, next_rank).state AS state").distinct()
    independent_set = ranks.rows.join(excluded, "state", "left_anti").withColumn(
        "block", F.pmod("rank.lot", F.lit(blocks))
    )
    lowest_degree = (
        ranks.rows.orderBy("rank").limit(block_states).withColumn("block", F.lit(-1))
    )
    pivots = (
        independent_set.unionByName(lowest_degree)
        .groupBy("state", "rank")
        .agg(F.min("block").alias("block"))
    )
    num_tasks = F.ceil(
        F.sum("rank.count").over(Window.partitionBy("block")) / _TRANSITIONS_PER_TASK
    )
    return Lookup.of(pivots.select("state", "block", num_tasks.alias("tasks")))


def _transitions_to_matrix(
    transitions: pd.DataFrame, rows: pd.Index, columns: pd.Index
) -> np.ndarray:
    matrix = np.zeros((len(rows), len(columns)))
    transitions = transitions[transitions.next_state.isin(columns)]
    matrix[
        rows.get_indexer(transitions.state), columns.get_indexer(transitions.next_state)
    ] = transitions.share
    return matrix


def _matrix_to_transitions(
    matrix: np.ndarray, rows: pd.Index, columns: pd.Index, is_exit: bool
) -> pd.DataFrame:
    idx = np.nonzero(matrix > 0)
    return pd.DataFrame(
        {
            "state": rows[idx[0]],
            "next_state": columns[idx[1]],
            "share": matrix[idx],
            "is_exit": is_exit,
        }
    )


def _eliminate_block(transitions: pd.DataFrame) -> pd.DataFrame:
    """Redirect this task's incoming transitions to the block's successors. Task 0 also returns the block's exits."""
    outgoing = transitions[transitions.is_own]
    incoming = transitions[~transitions.is_own]
    states = pd.Index(outgoing.state).union(incoming.next_state).unique()
    predecessors = pd.Index(incoming.state.unique())
    successors = pd.Index(outgoing.next_state).difference(states)
    internal = _transitions_to_matrix(outgoing, states, states)
    external = _transitions_to_matrix(outgoing, states, successors)
    # Transitive closure: masks spurious transitions from rounding and finds closed classes that make the system singular.
    reachable = np.eye(len(states), dtype=np.float32) + (internal > 0)
    while np.count_nonzero(
        expanded := np.minimum(reachable @ reachable, 1)
    ) > np.count_nonzero(reachable):
        reachable = expanded
    internal[reachable @ external.any(axis=1) == 0] = 0
    exits = (np.linalg.inv(np.eye(len(states)) - internal) * (reachable > 0)) @ external
    redirected = [
        _matrix_to_transitions(
            _transitions_to_matrix(incoming, predecessors, states) @ exits,
            predecessors,
            successors,
            False,
        )
    ]
    return pd.concat(
        [
            *redirected,
            _matrix_to_transitions(
                exits * (transitions.task.iloc[0] == 0), states, successors, True
            ),
        ]
    )
