"""A linear classifier trained with positive-unlabelled (PU) learning.

If a fraction ``prior`` of the unlabelled examples is positive, the negative-class risk can be estimated
without labelled negatives: it is the risk of classifying all unlabelled examples as negative, minus ``prior``
times the risk of classifying the positives as negative. A flexible model can drive that estimate below
zero by overfitting the positives, so it is kept non-negative, as in Kiryo et al. (2017).
"""

from dataclasses import dataclass

import numpy as np

# Adam decay rates (beta1, beta2) for the first and second moments of the gradient.
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the weights, plus the intercept stored as the last weight."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.shape[0])
            + weights[-1]
        )

    def mean_gradient(self, margin_gradients: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss with respect to the weights, given its derivative at each row's margin."""
        sums = np.bincount(
            self.columns, self.values * margin_gradients[self.rows], self.shape[1]
        )
        return np.append(sums, margin_gradients.sum()) / self.shape[0]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def class_risks(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> tuple[float, float]:
    """Estimate the logistic risk of the positive and negative classes from the margins of both samples."""
    loss_as_positive = np.logaddexp(0, -positive_margins).mean()
    loss_as_negative = np.logaddexp(0, positive_margins).mean()
    return (
        prior * loss_as_positive,
        np.logaddexp(0, unlabelled_margins).mean() - prior * loss_as_negative,
    )


def fit_weights(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    penalties: np.ndarray,
    steps: int = 400,
) -> np.ndarray:
    """Fit the weights and intercept by minimising the non-negative risk plus a per-weight L2 penalty."""
    weights = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    penalties = np.append(penalties, 0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        positive_margins = positives.margins(weights)
        unlabelled_margins = unlabelled.margins(weights)
        gradient = (
            prior * positives.mean_gradient(-sigmoid(-positive_margins))
            + penalties * weights
        )
        negative_risk_gradient = unlabelled.mean_gradient(
            sigmoid(unlabelled_margins)
        ) - prior * positives.mean_gradient(sigmoid(positive_margins))
        # A risk estimate below zero indicates overfitting, so switch to gradient ascent on that term.
        gradient += (
            negative_risk_gradient
            if class_risks(positive_margins, unlabelled_margins, prior)[1] >= 0
            else -negative_risk_gradient
        )

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-12)
        )
        weights -= 0.2 * (1 - step / steps) * direction
    return weights
