"""Ordered lists of threshold rules, learned by sequential covering (Cohen, 1995)."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

PRUNING_FRACTION = 1 / 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Works on arrays while rules are learned, and on columns when they are applied."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """Fires where all its conditions hold."""

    conditions: tuple[Condition, ...]

    def fires(self, features: Mapping):
        return reduce(
            lambda one, other: one & other,
            (condition.holds(features) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """One ``CASE`` expression that gives the wording of the first rule that fires, or null."""
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.fires(features), str(rule))
    return case


def learn_rules(
    features: Mapping[str, np.ndarray], wanted: np.ndarray, seed: int = 0
) -> list[Rule]:
    """Rules that fire on the ``wanted`` rows.

    Each is grown on two thirds of the rows that no earlier rule covers, and pruned on the other third.
    Learning ends with the first rule that is more often wrong than right or that explains less than it
    takes to write down, so noisy labels yield no rules.
    """
    rules = []
    uncovered = np.ones(len(wanted), bool)
    draws = np.random.default_rng(seed)
    while (wanted & uncovered).any():
        pruning = draws.random(len(wanted)) < PRUNING_FRACTION
        conditions = _grow_rule(features, wanted, uncovered & ~pruning)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, wanted, uncovered & pruning)
        covered = uncovered & rule.fires(features)
        if not _passes_mdl_check(
            rule, wanted[covered], wanted[uncovered], len(features)
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], wanted: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Add the most informative condition until none gains anything."""
    conditions = []
    while wanted[rows].any() and not wanted[rows].all():
        offers = [
            offer
            for name, values in features.items()
            for offer in _find_best_splits(name, values[rows], wanted[rows])
        ]
        gain, _, condition = max(offers, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        rows = rows & condition.holds(features)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, wanted: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """The FOIL gain, the margin and the condition of the best upper and the best lower threshold."""
    levels, level_of = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    rows_below, hits_below = (
        np.bincount(level_of, weights).cumsum()[:-1] for weights in (None, wanted)
    )
    sides = {
        False: (hits_below, rows_below),
        True: (wanted.sum() - hits_below, len(wanted) - rows_below),
    }
    offers = []
    for above, (hits, rows) in sides.items():
        gains = hits * np.log2(np.maximum(hits, 1) / rows / wanted.mean())
        low, high = levels[gains.argmax() :][:2]
        offers.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(name, above, float(low + high) / 2),
            )
        )
    return offers


def _prune_rule(
    conditions: list[Condition], features: Mapping, wanted: np.ndarray, rows: np.ndarray
) -> Rule:
    """The shortest beginning of the rule that does best on rows it was not grown on."""
    rewards = np.where(wanted, 1, -1) * rows
    beginnings = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(beginnings, key=lambda rule: rewards[rule.fires(features)].sum())


def _passes_mdl_check(
    rule: Rule, covered: np.ndarray, candidates: np.ndarray, feature_count: int
) -> bool:
    precision = covered.mean()
    base_rate = candidates.mean()
    outcomes = [(precision, base_rate), (1 - precision, 1 - base_rate)]
    bits_saved = len(covered) * sum(
        share * math.log2(share / usual) for share, usual in outcomes if share
    )
    # Many thresholds say nearly the same, so a condition is charged half of what it takes to name it.
    bits_spent = (
        len(rule.conditions) * math.log2(2 * feature_count * len(candidates)) / 2
    )
    return precision > 0.5 and bits_saved > bits_spent
