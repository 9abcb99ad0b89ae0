"""Weak supervision: estimate the accuracy of labeling rules from their agreement alone.

Each rule votes good or bad on a row, or abstains. The model learns one accuracy per rule and
assumes votes are conditionally independent given the row's true class (Dawid and Skene, 1979;
Ratner et al., 2016).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_VOTE_PATTERNS = 2**18
# Priors for rule accuracy and class balance, and their weight as a pseudo-count of rows.
PRIOR_ACCURACY = 0.9
PRIOR_GOOD_SHARE = 0.7
PRIOR_ROWS = 20
# Rules are correlated in practice, so agreement overstates accuracy. Cap it so no rule dominates.
MAX_ACCURACY = 0.99

VoteCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LabelingRule:
    """SQL conditions that vote bad (-1, checked first) or good (1); otherwise the rule abstains."""

    name: str
    bad_if: str | None = None
    good_if: str | None = None

    def vote(self) -> Column:
        """Return the rule's vote for each row."""
        is_bad = F.expr(self.bad_if or "false")
        is_good = F.expr(self.good_if or "false")
        return F.when(is_bad, -1).when(is_good, 1).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and the accuracy of each rule's votes."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the log-odds that a row is good, given its votes as a sequence or array column."""
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        return 1.0 / (1.0 + F.exp(-self.log_odds(votes)))


def rule_votes(rules: Sequence[LabelingRule]) -> Column:
    """Return an array column with one vote per rule."""
    return F.array(*(rule.vote() for rule in rules))


def fit_label_model(df: DataFrame, rules: Sequence[LabelingRule]) -> LabelModel:
    """Fit the model on all rows with a single aggregation.

    The model depends only on the row count per vote pattern, so only those counts are collected to
    the driver. The number of patterns is bounded by the rules, regardless of data size.
    """
    n_patterns = math.prod(1 + bool(rule.bad_if) + bool(rule.good_if) for rule in rules)
    if not 1 < n_patterns <= MAX_VOTE_PATTERNS:
        raise ValueError(
            f"The rules must allow between 2 and {MAX_VOTE_PATTERNS} vote patterns."
        )
    counts = df.groupBy(rule_votes(rules)).count().collect()
    return expectation_maximisation(
        dict(sorted((tuple(v), n) for v, n in counts)), len(rules)
    )


def expectation_maximisation(
    counts: VoteCounts, n_rules: int, tolerance: float = 1e-7, max_iterations: int = 200
) -> LabelModel:
    """Run EM on the vote pattern counts until convergence or ``max_iterations``."""
    model = LabelModel(PRIOR_GOOD_SHARE, (PRIOR_ACCURACY,) * n_rules)
    for _ in range(max_iterations):
        prev_model, model = model, _run_em_step(model, counts)
        prev_params, params = (
            (m.good_share, *m.accuracies) for m in (prev_model, model)
        )
        if math.dist(prev_params, params) < tolerance:
            break
    return model


def _run_em_step(model: LabelModel, counts: VoteCounts) -> LabelModel:
    expected_good = PRIOR_ROWS * PRIOR_GOOD_SHARE
    expected_correct = [PRIOR_ROWS * PRIOR_ACCURACY] * len(model.accuracies)
    total_votes = [PRIOR_ROWS] * len(model.accuracies)
    for votes, count in counts.items():
        p_good = 1.0 / (1.0 + math.exp(-model.log_odds(votes)))
        expected_good += count * p_good
        for i, vote in enumerate(votes):
            if vote:
                total_votes[i] += count
                expected_correct[i] += count * (p_good if vote > 0 else 1.0 - p_good)
    # Floor accuracy at 0.5: a rule may be uninformative, but its votes are never inverted.
    accuracies = (
        min(max(correct / total, 0.5), MAX_ACCURACY)
        for correct, total in zip(expected_correct, total_votes)
    )
    return LabelModel(
        expected_good / (sum(counts.values()) + PRIOR_ROWS), tuple(accuracies)
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1.0 - probability))
