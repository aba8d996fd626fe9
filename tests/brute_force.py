"""Brute-force Python reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import pairwise
from math import log

import numpy as np


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Return the graph's connected components as sets of nodes."""
    components: list[set] = []
    for edge in set(edges):
        connected = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes.isdisjoint(edge)] + [
            set(edge).union(*connected)
        ]
    return components


def reach_probabilities(
    transitions: Sequence[tuple[str, str]], target: str, steps: int = 2000
) -> dict[str, float]:
    """Approximate the probability of eventually reaching the target from each state by iterating the Markov chain."""
    weights = Counter(transitions)
    totals = Counter(state for state, _ in transitions)
    probabilities = {target: 1.0}
    for _ in range(steps):
        next_probabilities = defaultdict(float)
        for (state, next_state), weight in weights.items():
            next_probabilities[state] += (
                weight / totals[state] * probabilities.get(next_state, 0.0)
            )
        probabilities = next_probabilities | {target: 1.0}
    return probabilities


def compute_ratings(
    answers: Sequence[dict], num_iterations: int
) -> dict[tuple, tuple[int, int, float]]:
    """Compute the answer count, win count and Bradley-Terry rating per (site, kind, ID) from individual answers."""
    matches = defaultdict(list)
    for answer in answers:
        learner = answer["dn"], "learner", answer["userid"]
        question = answer["dn"], "question", answer["questionid"]
        matches[learner].append((question, answer["question_answer"]))
        matches[question].append((learner, 1 - answer["question_answer"]))
    wins = {
        player: sum(won for _, won in results) for player, results in matches.items()
    }
    ratings = dict.fromkeys(matches, 1.0)
    for kind in ("learner", "question") * num_iterations:
        for player in (player for player in matches if player[1] == kind):
            weight = sum(
                1 / (ratings[player] + ratings[opponent])
                for opponent, _ in matches[player]
            )
            ratings[player] = (1 + wins[player]) / (2 / (ratings[player] + 1) + weight)
    return {
        player: (len(results), wins[player], ratings[player])
        for player, results in matches.items()
    }


def area_under_curve(predictions: Sequence[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    positives, negatives = (
        np.array([prob for prob, label in predictions if label == value])
        for value in (True, False)
    )
    return float(
        np.mean(
            [
                np.mean(score > negatives) + np.mean(score == negatives) / 2
                for score in positives
            ]
        )
    )


def log_loss(predictions: Sequence[tuple[float, bool]]) -> float:
    return -sum(log(prob if label else 1 - prob) for prob, label in predictions) / len(
        predictions
    )


def catalog_changes(
    log_name: str, records: Sequence[dict], key_columns: Sequence[str]
) -> list[tuple]:
    """Diff each site's consecutive snapshots of one log by comparing sets of field values."""
    snapshots = defaultdict(lambda: defaultdict(set))
    for record in records:
        key = tuple(record.get(name) for name in key_columns)
        snapshots[record["dn"], record["dt"]][key].update(
            item for item in record.items() if item[0] != "dt"
        )
    changes = []
    for older, newer in pairwise(sorted(snapshots)):
        for key in (
            {*snapshots[older], *snapshots[newer]} if older[0] == newer[0] else ()
        ):
            old, new = snapshots[older][key], snapshots[newer][key]
            changed_fields = ",".join(sorted({name for name, _ in old ^ new}))
            change = (
                ("edited", changed_fields)
                if old and new
                else ("added" if new else "removed", None)
            )
            changes += [(log_name, *newer, older[1], *key, *change)] * (old != new)
    return changes
