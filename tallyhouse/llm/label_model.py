"""Weak supervision: estimate labeler reliability from votes alone, then train a classifier.

The label model follows Dawid and Skene (1979) and is fitted by expectation-maximisation. Its soft
labels train a logistic regression, as in data programming (Ratner et al., 2016). Both operate on
counts of distinct vote patterns, so their cost does not grow with the corpus. Both use a weak
prior on the labelers, which dominates on small datasets and has little effect on large ones.
"""

from dataclasses import dataclass

import numpy as np

# The prior, weighted as PRIOR_PSEUDO_COUNT examples per class: a labeler votes on 40% of the
# examples in its target class and on 1% of the others, and 25% of all examples are positive.
PRIOR_PSEUDO_COUNT = 50.0
SPEAKS_IF_RIGHT, SPEAKS_IF_WRONG = 0.4, 0.01
POSITIVE_CLASS_PRIOR = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's probability of voting, given a positive or a negative example."""

    if_positive: np.ndarray
    if_negative: np.ndarray
    positive_share: float

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        vote_log_ratio = np.log(self.if_positive / self.if_negative)
        abstain_log_ratio = np.log1p(-self.if_positive) - np.log1p(-self.if_negative)
        prior_log_odds = np.log(self.positive_share / (1 - self.positive_share))
        return prior_log_odds + votes @ vote_log_ratio + (1 - votes) @ abstain_log_ratio

    def reliabilities(self, polarities: np.ndarray) -> np.ndarray:
        """Return each labeler's precision: the probability that it is correct when it votes."""
        positive = self.positive_share * self.if_positive
        negative = (1 - self.positive_share) * self.if_negative
        return np.where(polarities, positive, negative) / (positive + negative)


def build_prior_model(polarities: np.ndarray) -> LabelModel:
    return LabelModel(
        np.where(polarities, SPEAKS_IF_RIGHT, SPEAKS_IF_WRONG),
        np.where(polarities, SPEAKS_IF_WRONG, SPEAKS_IF_RIGHT),
        POSITIVE_CLASS_PRIOR,
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, polarities: np.ndarray, n_iter: int = 200
) -> tuple[LabelModel, np.ndarray]:
    """Fit the label model and return it with each vote pattern's probability of being positive.

    ``votes`` is 1 where a labeler voted, and ``polarities`` is true for labelers that vote positive.
    Patterns with no positive vote are treated as negative, which prevents label switching.
    """
    model = prior = build_prior_model(polarities)
    has_positive_vote = votes[:, polarities].any(axis=1)

    def smooth_rate(
        weights: np.ndarray, observed: np.ndarray, prior_rate: np.ndarray | float
    ) -> np.ndarray:
        return (weights @ observed + PRIOR_PSEUDO_COUNT * prior_rate) / (
            weights.sum() + PRIOR_PSEUDO_COUNT
        )

    for _ in range(n_iter):
        posterior = has_positive_vote * sigmoid(model.log_odds(votes))
        model = LabelModel(
            smooth_rate(counts * posterior, votes, prior.if_positive),
            smooth_rate(counts * (1 - posterior), votes, prior.if_negative),
            float(smooth_rate(counts, posterior, POSITIVE_CLASS_PRIOR)),
        )
    return model, has_positive_vote * sigmoid(model.log_odds(votes))


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_mean: np.ndarray,
    n_iter: int = 50,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with a unit Gaussian prior at ``prior_mean``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + ((weights - prior_mean) ** 2).sum() / 2
        )

    weights = prior_mean
    for _ in range(n_iter):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - soft_labels)) + weights - prior_mean
        )
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        newton_step = np.linalg.solve(hessian + np.eye(len(prior_mean)), gradient)
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
