"""Ordered lists of threshold rules, learned by sequential covering and run as one Spark ``CASE`` expression.

Each rule is grown on two thirds of the examples that earlier rules left uncovered and pruned on the other third, as in
Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions.logic import all_of, first_match

Examples = Mapping[str, np.ndarray]

_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on the given feature values."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. A row is flagged by the first rule it matches, if any."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def describe(self) -> list[str]:
        """Return the rules in order as SQL predicates."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_rule(self) -> Column:
        """Return the SQL text of each row's first matching rule, or null. Each feature must exist as a column."""
        predicates = (
            all_of(condition.holds(F.col(condition.feature)) for condition in rule)
            for rule in self.rules
        )
        return first_match(zip(predicates, self.describe(), strict=True)).cast("string")


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules until no candidate covers ``min_support`` remaining positives with at least ``min_precision``.

    Each of the three folds is used once as the pruning set, and the most accurate candidate rule is kept.
    """
    rules = []
    while labels.any():
        # Stratify by class so that every fold gets positive examples.
        fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _NUM_FOLDS
        candidates = []
        for held_out in (fold_ids == fold for fold in range(_NUM_FOLDS)):
            unpruned_rule = _grow(
                _select_examples(examples, ~held_out), labels[~held_out]
            )
            if rule := _prune_rule(
                unpruned_rule, _select_examples(examples, held_out), labels[held_out]
            ):
                covered_labels = labels[_coverage_mask(rule, examples)]
                if (
                    covered_labels.sum() >= min_support
                    and covered_labels.mean() >= min_precision
                ):
                    candidates.append(
                        (
                            2 * covered_labels.sum() - len(covered_labels),
                            -len(rule),
                            rule,
                        )
                    )
        if not candidates:
            break
        rules.append(max(candidates, key=lambda candidate: candidate[:2])[2])
        uncovered = ~_coverage_mask(rules[-1], examples)
        examples = _select_examples(examples, uncovered)
        labels = labels[uncovered]
    return DecisionList(tuple(rules))


def _grow(examples: Examples, labels: np.ndarray) -> list[Condition]:
    """Grow a rule greedily by information gain until it covers no negatives or no condition has a positive gain."""
    rule = []
    while labels.any() and not labels.all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, labels)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(examples[condition.feature])
        examples, labels = _select_examples(examples, covered), labels[covered]
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best condition in each direction, with its FOIL gain and its normalized margin as a tiebreaker."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below, n_pos_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    counts_by_side = {
        False: (n_pos_below, n_below),
        True: (labels.sum() - n_pos_below, len(values) - n_below),
    }
    splits = []
    for above, (n_pos, n_covered) in counts_by_side.items():
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / labels.mean())
        low, high = unique_values[gains.argmax() :][:2].tolist()
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature, above, _round_midpoint(low, high)),
            )
        )
    return splits


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            number
            for number in rounded
            if abs(number - midpoint) <= (high - low) / 4 and number < high
        ),
        low,
    )


def _prune_rule(
    rule: Sequence[Condition], examples: Examples, labels: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule with the best score on the held-out examples.

    Returns an empty rule if no prefix covers more positives than negatives.
    """
    prefixes = [tuple(rule[:length]) for length in range(1, len(rule) + 1)]
    scores = [
        np.where(labels, 1, -1)[_coverage_mask(prefix, examples)].sum()
        for prefix in prefixes
    ]
    return prefixes[np.argmax(scores)] if max(scores, default=0) > 0 else ()


def _coverage_mask(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(examples[condition.feature]) for condition in rule]
    )


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
