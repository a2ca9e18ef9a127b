"""Decision lists learned by sequential covering, based on Cohen, "Fast Effective Rule Induction" (1995).

Each rule is grown one threshold at a time on two thirds of the examples not covered by earlier rules, then pruned on
the remaining third. The result is short enough to read and runs as one Spark conditional expression.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of Spark columns or a pandas DataFrame."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first match flags a row; unmatched rows pass."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        matched_rule = when(lit(False), "")
        for rule in self.rules:
            matched_rule = matched_rule.when(
                _matches_rule(rule, features), _format_rule(rule)
            )
        return matched_rule

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"flag if {_format_rule(rule)}" for rule in self.rules),
                "otherwise pass",
            ]
        )


def learn_decision_list(
    features: pd.DataFrame,
    labels: pd.Series,
    max_rules: int = 20,
    max_conditions: int = 5,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive ``labels``. Examples must be shuffled and have no missing features.

    Training stops when a rule would cover fewer than ``min_support`` positives or have a precision of 0.5 or less.
    """

    def uncovered_mask(rules: Sequence[Rule]) -> pd.Series:
        return reduce(
            operator.and_,
            (~_matches_rule(rule, features) for rule in rules),
            pd.Series(True, labels.index),
        )

    def learn_on_uncovered(rules: Sequence[Rule]) -> list[Rule]:
        uncovered = uncovered_mask(rules)
        return _learn_next_rule(
            features[uncovered], labels[uncovered], max_conditions, min_support
        )

    rules: list[Rule] = []
    while len(rules) < max_rules and (new_rules := learn_on_uncovered(rules)):
        rules += new_rules
    # Early rules may cover examples that later rules fit better, so relearn each rule with the others held fixed.
    for i in reversed(range(len(rules))):
        before, after = rules[:i], rules[i + 1 :]
        revised = before + learn_on_uncovered(before + after) + after
        if (uncovered_mask(revised) == labels).sum() <= (
            uncovered_mask(rules) == labels
        ).sum():
            rules = revised
    return DecisionList(tuple(rules))


def _learn_next_rule(
    features: pd.DataFrame, labels: pd.Series, max_conditions: int, min_support: int
) -> list[Rule]:
    """Grow and prune one rule. Return an empty list if none is found with enough support and precision."""
    held_out = labels.groupby(labels).cumcount() % 3 == 2
    if not labels.any() or not (
        grown := _grow_rule(features[~held_out], labels[~held_out], max_conditions)
    ):
        return []
    pruned = _prune_rule(grown, features[held_out], labels[held_out])
    rule = tuple(
        {
            (condition.feature, condition.above): condition for condition in pruned
        }.values()
    )
    covered = _matches_rule(rule, features)
    covered_labels = labels[covered]
    return (
        []
        if covered_labels.sum() < min_support
        or covered_labels.mean() <= 0.5
        or labels[covered & held_out].mean() <= 0.5
        else [rule]
    )


def _matches_rule(rule: Sequence[Condition], features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _grow_rule(features: pd.DataFrame, labels: pd.Series, max_conditions: int) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only positive examples."""
    rule: list[Condition] = []
    while len(rule) < max_conditions and not labels.all():
        splits = [
            _find_best_split(features[name], above, labels.to_numpy())
            for name in features
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(features)
        features, labels = features[covered], labels[covered]
    return tuple(rule)


def _find_best_split(
    feature: pd.Series, above: bool, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the best split's FOIL gain, relative gap width and condition, with the threshold at the gap's midpoint."""
    order = np.argsort(feature.to_numpy() * (-1 if above else 1))
    values = feature.to_numpy()[order]
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    if not len(split_indices):
        return 0.0, 0.0, None
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    condition = Condition(
        str(feature.name), above, float((last_covered + first_uncovered) / 2)
    )
    return gains.max(), abs(last_covered - first_uncovered) / np.ptp(values), condition


def _prune_rule(rule: Rule, features: pd.DataFrame, labels: pd.Series) -> Rule:
    """Return the shortest prefix with the best holdout score, or the full rule if no prefix scores above zero."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = labels[_matches_rule(prefix, features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix
    )
    return best_prefix if score_prefix(best_prefix) > 0 else rule
