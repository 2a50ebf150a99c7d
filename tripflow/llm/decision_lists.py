"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the
remaining third, as in Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.columns import all_of


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the condition on a pandas DataFrame, or build the equivalent Spark predicate."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the first matching rule as text, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicate = all_of(condition.holds(features) for condition in rule)
        case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
    return case_expr


def _filter_by_rule(examples: pd.DataFrame, rule: Rule) -> pd.DataFrame:
    for condition in rule:
        examples = examples[condition.holds(examples)]
    return examples


def _smoothed_precision(examples: pd.DataFrame) -> float:
    """Return the weighted positive rate, Laplace-smoothed toward 0.5 for small samples."""
    if examples.empty:
        return 0.5
    precision = np.average(examples["target"], weights=examples["weight"])
    return (precision * len(examples) + 1) / (len(examples) + 2)


def _candidate_splits(examples: pd.DataFrame, feature: str) -> pd.DataFrame:
    """Return every candidate split on a feature, with its information ``gain`` and ``margin``."""
    sorted_examples = examples.sort_values(feature, kind="stable")
    values, targets, weights = (
        sorted_examples[name].to_numpy() for name in (feature, "target", "weight")
    )
    split_indices = np.flatnonzero(np.diff(values))
    cumulative = np.column_stack([targets, weights * targets, weights]).cumsum(axis=0)
    pos_count, pos_weight, weight = np.vstack(
        [cumulative[split_indices], cumulative[-1] - cumulative[split_indices]]
    ).T
    lift = np.maximum(pos_weight, 1e-12) / weight / np.average(targets, weights=weights)
    scale = values[~targets].std() + 0.01 * values.std()
    return pd.DataFrame(
        {
            "feature": feature,
            "above": np.repeat([False, True], len(split_indices)),
            "threshold": np.tile(
                (values[split_indices] + values[split_indices + 1]) / 2, 2
            ),
            "margin": np.tile(np.diff(values)[split_indices] / scale, 2),
            "hits": pos_count,
            "gain": pos_weight * np.log2(lift),
        }
    )


def _best_condition(
    examples: pd.DataFrame, features: Sequence[str]
) -> Condition | None:
    """Select the widest-margin split among those within one standard error of the highest gain.

    The highest-gain split tends to lie close to the negative class, causing false positives on
    unseen data.
    """
    splits = pd.concat(
        [_candidate_splits(examples, feature) for feature in features],
        ignore_index=True,
    )
    splits = splits[splits["gain"] > 1e-6]
    if splits.empty:
        return None
    best = splits.loc[splits["gain"].idxmax()]
    candidates = splits[
        splits["gain"] >= best["gain"] * (1 - (best["hits"] + 1) ** -0.5)
    ]
    selected = candidates.loc[candidates["margin"].idxmax()]
    return Condition(
        selected["feature"], bool(selected["above"]), float(selected["threshold"])
    )


def _grow_rule(examples: pd.DataFrame, features: Sequence[str]) -> Rule:
    rule = ()
    while examples["target"].nunique() > 1 and (
        condition := _best_condition(examples, features)
    ):
        rule += (condition,)
        examples = _filter_by_rule(examples, (condition,))
    return rule


def _prune_rule(rule: Rule, examples: pd.DataFrame) -> Rule:
    """Return the shortest rule prefix that maximizes smoothed precision on held-out examples."""
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return max(
        prefixes,
        key=lambda prefix: _smoothed_precision(_filter_by_rule(examples, prefix)),
        default=(),
    )


def _reduces_description_length(
    rule: Rule, examples: pd.DataFrame, choices: int
) -> bool:
    """Check whether the rule takes fewer bits to encode than the positive examples it covers."""
    bits_per_positive = -np.log2(
        np.average(examples["target"], weights=examples["weight"])
    )
    return _filter_by_rule(examples, rule)["target"].sum() * bits_per_positive > len(
        rule
    ) * np.log2(choices)


def learn_rules(
    examples: pd.DataFrame, features: Sequence[str], min_precision: float = 0.75
) -> list[Rule]:
    """Learn an ordered list of rules that match examples whose boolean ``target`` is true.

    ``examples`` must be shuffled and have a ``weight`` column and finite ``features``. Training
    stops at the first rule that has insufficient precision or does not reduce description length.
    """
    rules = []
    while examples["target"].any():
        is_holdout = examples.groupby("target").cumcount() % 3 == 2
        rule = _prune_rule(
            _grow_rule(examples[~is_holdout], features), examples[is_holdout]
        )
        covered = _filter_by_rule(examples, rule)
        if not (
            rule
            and _reduces_description_length(
                rule, examples, choices=len(features) * len(examples)
            )
            and _smoothed_precision(covered) >= min_precision
            and _smoothed_precision(_filter_by_rule(examples[is_holdout], rule)) >= 0.5
        ):
            break
        rules.append(rule)
        examples = examples.drop(covered.index)
    return rules
