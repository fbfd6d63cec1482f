"""Logistic regression from positive and unlabelled (PU) examples.

Given the positive class prior, the risk on the unobserved negatives equals the loss on the
unlabelled data minus the prior times the loss on the positives, both scored as negatives. A
flexible model can drive this estimate below zero by overfitting the positives, so it is clamped at
zero, and gradient ascent raises it again when it falls far below (Kiryo et al. 2017,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator").

The clamp is applied separately on each side of the decision boundary. With a single clamp, a few
large-margin examples can push the estimate so far below zero that errors on all the clean
examples go unpenalised.
"""

from dataclasses import dataclass

import numpy as np

_STEPS, _FIRST_STEP_SIZE = 400, 0.1
# Standard Adam decay rates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
# Shrink weights towards this fraction of their mean, so rare features are informed by the others.
_POOLING = 0.9
# Excess loss on the positives up to this factor is attributed to noise or an inaccurate prior.
_TOLERANCE = 3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseRows:
    """``n_rows`` examples in COO format: ``values[i]`` is at ``(rows[i], features[i])``.

    ``importance`` is the sample weight applied to each example's loss.
    """

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    importance: np.ndarray | float = 1.0

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds. The last weight is the intercept."""
        terms = self.values * weights[self.features]
        return np.bincount(self.rows, terms, self.n_rows) + weights[-1]

    def gradient(self, margin_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Return the mean loss gradient for the weights, given the derivative at each margin."""
        margin_grads = margin_grads * self.importance
        feature_grads = np.bincount(
            self.features, self.values * margin_grads[self.rows], n_features
        )
        return np.append(feature_grads, margin_grads.sum()) / self.n_rows


def fit_non_negative_risk(
    positive: SparseRows,
    unlabelled: SparseRows,
    n_features: int,
    prior: float,
    penalty: float,
) -> np.ndarray:
    """Fit with Adam and return the non-negative feature weights, followed by the intercept."""
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_features + 1))
    penalty *= np.mean(unlabelled.importance)
    for step in range(1, _STEPS + 1):
        gradient = _risk_gradient(positive, unlabelled, weights, prior)
        shrinkage_target = _POOLING * weights[:-1].sum() / max(n_features, 1)
        gradient[:-1] += penalty * (weights[:-1] - shrinkage_target)

        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        scale = (1 - _MEAN_DECAY**step) * (
            np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        )
        weights -= _FIRST_STEP_SIZE * (1 - step / _STEPS) * first_moment / scale
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _risk_gradient(
    positive: SparseRows, unlabelled: SparseRows, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the clamped risk, or a corrective gradient when overfitting."""

    def predict_labels(margins: np.ndarray) -> np.ndarray:
        return (margins > 0).astype(int)

    def compute_negative_losses(
        examples: SparseRows, margins: np.ndarray
    ) -> np.ndarray:
        losses = examples.importance * np.logaddexp(0, margins)
        return np.bincount(predict_labels(margins), losses, 2) / examples.n_rows

    positive_margins = positive.margins(weights)
    unlabelled_margins = unlabelled.margins(weights)
    unlabelled_loss = compute_negative_losses(unlabelled, unlabelled_margins)
    positive_loss = prior * compute_negative_losses(positive, positive_margins)
    is_overfit = _TOLERANCE * unlabelled_loss < positive_loss
    is_unclamped = unlabelled_loss > positive_loss
    if is_overfit.any() and unlabelled_loss.sum() < positive_loss.sum():
        positive_grads = prior * sigmoid(positive_margins)
        unlabelled_grads = -sigmoid(unlabelled_margins)
    else:
        positive_grads = prior * (
            sigmoid(positive_margins) * ~is_unclamped[predict_labels(positive_margins)]
            - 1
        )
        unlabelled_grads = (
            sigmoid(unlabelled_margins)
            * is_unclamped[predict_labels(unlabelled_margins)]
        )
    n_features = len(weights) - 1
    return positive.gradient(positive_grads, n_features) + unlabelled.gradient(
        unlabelled_grads, n_features
    )
