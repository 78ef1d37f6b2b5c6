"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the uncovered examples, pruned on the remaining third, and
revised once all rules are learned (Fürnkranz and Widmer, 1994; Cohen, 1995). The resulting rules
are human-readable and run as plain SQL.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A rule matches when all of its conditions are true."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            is_match = lit(True)
            for condition in rule:
                is_match &= condition.holds(features)
            case_expr = case_expr.when(is_match, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.9,
    clearance: float = 0.0,
) -> DecisionList:
    """Learn rules for the positive class until one fails ``min_support`` or ``min_precision``.

    Negative examples within ``clearance`` standard deviations of a threshold are penalized as
    false positives. This favors rules that also exclude negatives not seen in the sample.
    """
    rules, indices = [], np.arange(len(labels))
    while labels[indices].sum() >= min_support:
        indices_by_class = indices[np.argsort(~labels[indices], kind="stable")]
        grow_indices = np.delete(indices_by_class, np.s_[2::3])
        prune_indices = indices_by_class[2::3]
        grown_rule = _grow_rule(examples, labels, grow_indices, clearance)
        rule = _prune_rule(grown_rule, examples, labels, prune_indices, min_precision)
        is_covered = _get_coverage_mask(rule, examples)[indices]
        covered_labels = labels[indices[is_covered]]
        if not rule or covered_labels.sum() < max(
            min_support, min_precision * len(covered_labels)
        ):
            break
        rules.append(rule)
        indices = indices[~is_covered]
    for i, rule in enumerate(rules):
        other_rules = rules[:i] + rules[i + 1 :]
        rules[i] = _revise(rule, other_rules, examples, labels, clearance)
    return DecisionList(tuple(filter(None, rules)))


def _revise(
    rule: Rule,
    other_rules: list[Rule],
    examples: Examples,
    labels: np.ndarray,
    clearance: float,
) -> Rule:
    """Regrow a rule on the examples no other rule covers, and use the result if it is no worse.

    Return an empty rule if it is redundant. An early rule may overgeneralize to cover an outlier
    that a later rule covers anyway.
    """
    is_uncovered = np.ones(len(labels), bool)
    for other_rule in filter(None, other_rules):
        is_uncovered &= ~_get_coverage_mask(other_rule, examples)

    def score_rule(candidate: Rule) -> int:
        covered_labels = labels[is_uncovered & _get_coverage_mask(candidate, examples)]
        return 2 * covered_labels.sum() - len(covered_labels) if candidate else 0

    if score_rule(rule) <= 0:
        return ()
    regrown_rule = _grow_rule(
        examples, labels, np.flatnonzero(is_uncovered), clearance
    )[: len(rule)]
    tightest_conditions = {
        (cond.feature, cond.above): cond
        for cond in max(regrown_rule, rule, key=score_rule)
    }
    return tuple(tightest_conditions.values())


def _get_coverage_mask(rule: Rule, examples: Examples) -> np.ndarray:
    is_covered = np.ones(len(next(iter(examples.values()))), bool)
    for condition in rule:
        is_covered &= condition.holds(examples)
    return is_covered


def _grow_rule(
    examples: Examples, labels: np.ndarray, indices: np.ndarray, clearance: float
) -> Rule:
    """Greedily add conditions by information gain until only positive examples are covered."""
    rule = []
    while not labels[indices].all():
        gain, _, condition = max(
            _find_best_threshold(
                name, above, values[indices], labels[indices], clearance
            )
            for name, values in examples.items()
            for above in (True, False)
        )
        if gain <= 0:
            break
        rule.append(condition)
        indices = indices[condition.holds(examples)[indices]]
    return tuple(rule)


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray, clearance: float
) -> tuple[float, float, Condition]:
    """Return the gain, tie-breaking margin and condition of the best midpoint split."""
    negative_std = values[~labels].std()
    values = values + ~labels * clearance * (negative_std if above else -negative_std)
    order = np.argsort(-values if above else values)
    sorted_values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    gaps = np.abs(np.diff(sorted_values))
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        gaps > 1e-9, true_positives * np.log2(precision / labels.mean()), 0
    )
    best_index = gains.argmax()
    margin = gaps[best_index] / (negative_std + 1e-9)
    threshold = float(sorted_values[best_index] + sorted_values[best_index + 1]) / 2
    return round(gains[best_index], 9), margin, Condition(feature, above, threshold)


def _prune_rule(
    rule: Rule,
    examples: Examples,
    labels: np.ndarray,
    indices: np.ndarray,
    min_precision: float,
) -> Rule:
    """Drop trailing conditions if the newly covered holdout examples exceed ``min_precision``."""

    def score_prefix(length: int) -> tuple[float, int]:
        covered_labels = labels[
            indices[_get_coverage_mask(rule[:length], examples)[indices]]
        ]
        return covered_labels.sum() - min_precision * len(covered_labels), length

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
