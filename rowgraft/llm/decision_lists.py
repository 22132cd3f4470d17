"""Learn decision lists by sequential covering and compile them to Spark expressions.

Each rule is grown by FOIL gain on two thirds of the remaining examples, pruned on the other third,
and kept only if it is statistically significant on that pruning set (Fürnkranz and Widmer, 1994;
Cohen, 1995). The examples it covers are then removed, and the next rule is learned from the rest.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum likelihood-ratio statistic for a rule on the pruning set (p < 0.001).
CHI_SQUARE_CRITICAL_VALUE = 10.83
# A condition must correct more than this many pruning examples, to avoid overfitting label noise.
CONDITION_COST = 2


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, features: Mapping):
        """Evaluate the condition on a mapping of feature names to NumPy arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def covers(self, features: Mapping):
        """Evaluate the rule on a mapping of feature names to NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join(map(str, self.rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression returning the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.covers(features), F.lit(str(rule)))
        return case_expr


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that cover the positive examples. The input must be in random order."""
    remaining = np.ones(len(labels), bool)
    prune_mask = np.arange(len(labels)) % 3 == 2
    rules = []
    while len(rules) < max_rules:
        conditions = _grow_rule(
            features, labels, remaining & ~prune_mask, max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, remaining & prune_mask)
        covered = rule.covers(features)
        if not _is_significant(
            labels[remaining & prune_mask & covered], labels[remaining].mean()
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions and 0 < labels[covered].sum() < covered.sum()
    ):
        candidates = [
            _find_best_threshold(name, above, values[covered], labels[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, normalized gap width and condition of the best split."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = true_positives[splits] * (
        np.log2(true_positives[splits] / (splits + 1)) - np.log2(labels.mean())
    )
    low, high = sorted(values[splits[gains.argmax()] :][:2].tolist())
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(name, above, _choose_round_threshold(low, high)),
    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 17))
    margin = (high - low) / 4
    return next(
        (value for value in rounded if low + margin <= value < high - margin), low
    )


def _prune_rule(
    conditions: Sequence[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the rule prefix that maximizes correct classifications minus a length penalty."""
    signed_labels = np.where(labels, 1, -1) * prune_mask

    def score_rule(rule: Rule) -> int:
        return signed_labels[rule.covers(features)].sum() - CONDITION_COST * len(
            rule.conditions
        )

    return max(
        (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))),
        key=score_rule,
    )


def _is_significant(covered_labels: np.ndarray, base_rate: float) -> bool:
    true_positives = int(covered_labels.sum())
    total = len(covered_labels)
    if true_positives <= total * max(base_rate, 0.5):
        return False
    outcomes = ((true_positives, base_rate), (total - true_positives, 1 - base_rate))
    log_likelihood_ratio = sum(
        count * log(count / (total * rate)) for count, rate in outcomes if count
    )
    return 2 * log_likelihood_ratio >= CHI_SQUARE_CRITICAL_VALUE
