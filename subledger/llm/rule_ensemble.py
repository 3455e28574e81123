"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) evaluated as Spark expressions.

Candidate rules come from shallow gradient-boosted trees: the path to each node is one conjunctive
rule. L1-regularized logistic regression then fits the rule weights, shrinking most to zero.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_LASSO_STEPS = 1500


class Condition(NamedTuple):
    """A threshold test on one feature: `>` if `above` is set, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a dictionary of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A model whose log odds are an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a single expression over a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. With one class or no rows, it predicts the smoothed prior."""
    positives = labels.sum()
    prior = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
    if positives in (0, len(labels)):
        return RuleEnsemble(prior, {})

    # Deduplicate rules that match the same rows, keeping the shortest.
    paths = sorted(set(_boosted_paths(features, labels, prior, num_trees, max_depth)))
    rules = {}
    for path in sorted(paths, key=len):
        rules.setdefault(np.packbits(_evaluate_rule(path, features)).tobytes(), path)
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.column_stack(
        [_evaluate_rule(rule, features) for rule in rules.values()]
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, labels, penalty)
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules.values(), weights.tolist()) if w}
    )


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit weights for boolean columns, minimising mean log loss plus `penalty` times the L1 norm.

    Uses accelerated proximal gradient descent on deduplicated rows. The intercept is not penalized.
    """
    packed = np.packbits(np.column_stack([rule_matrix, labels > 0]), axis=1)
    _, rows, counts = np.unique(packed, axis=0, return_index=True, return_counts=True)
    means = rule_matrix.mean(axis=0)
    sample_weights = counts / len(labels)
    labels = labels[rows]
    design = np.column_stack([np.ones(len(rows)), rule_matrix[rows] - means])
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = (
            lookahead
            - step_size
            * (sample_weights * (_sigmoid(design @ lookahead) - labels))
            @ design
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return float(weights[0] - weights[1:] @ means), weights[1:]


def _boosted_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Yield the node paths of trees that each fit the residuals on a random half of the features."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        predicted = _sigmoid(log_odds)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        names = rng.permutation(list(features))[: (len(features) + 1) // 2].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            node_features = (
                {name: features[name][rows] for name in names}
                if len(path) < max_depth
                else {}
            )
            conditions = _find_best_split(node_features, residuals[rows])
            if not conditions:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                log_odds[rows] += _LEARNING_RATE * leaf_value
            for condition in conditions:
                yield tuple(sorted((*path, condition)))
                nodes.append(((*path, condition), rows[condition.holds(node_features)]))


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray
) -> list[Condition]:
    """Return both conditions of the split that most reduces residual variance, or [] if none does."""
    best_gain = 1e-9
    conditions = []
    n_rows = len(residuals)
    n_left = np.arange(1, n_rows)
    meets_min_leaf = np.minimum(n_left, n_rows - n_left) >= _MIN_LEAF_ROWS
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        values = values[order]
        sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        gains = (
            sums**2
            * n_rows
            / (n_left * (n_rows - n_left))
            * (meets_min_leaf & (np.diff(values) > 0))
        )
        if gains.max(initial=0) > best_gain:
            best_gain, split_idx = gains.max(), gains.argmax()
            threshold = float(values[split_idx] + values[split_idx + 1]) / 2
            conditions = [Condition(name, above, threshold) for above in (False, True)]
    return conditions


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
