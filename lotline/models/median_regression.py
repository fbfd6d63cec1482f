"""Median (least absolute deviations) regression, fitted in about ten passes over the data.

Newton's method minimizes ``sqrt(residual**2 + smoothing**2)``, a smooth approximation of the
absolute error, while the smoothing parameter decreases. Each iteration also yields a lower bound
on the optimal error by linear programming duality, so the fit stops once the duality gap is
within tolerance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from lotline.functions.columns import quoted
from lotline.models.least_squares import COLLINEARITY_TOLERANCE, LinearModel
from lotline.models.moments import Scatter, compute_scatter
from lotline.models.totals import aggregate_batches
from lotline.operators.quantiles import Quantile, summarize
from lotline.workspace import run_in_parallel

# Each iteration tries several step sizes along three search directions, ranging from Newton's (0)
# to iteratively reweighted least squares (1), which is slower but always a descent direction.
_DAMPING_FACTORS = np.array([0.0, 0.03, 1.0])
_LENGTHS = np.array([1 / 16, 1 / 4, 1 / 2, 1.0, 2.0, 4.0])
# The fit has stalled if the duality gap does not shrink by 1% over this many iterations.
_PATIENCE = 40


@dataclass(frozen=True)
class MedianFit:
    """A fitted model, its mean absolute error (MAE), and a lower bound on the optimal MAE."""

    model: LinearModel
    mean_abs_error: float
    lower_bound: float
    n_rows: int


class _WhitenedProblem:
    """The regression problem with an intercept and uncorrelated, unit-variance predictors."""

    def __init__(
        self, df: DataFrame, rows: Scatter, predictors: Sequence[str], label: str
    ):
        self.n_rows = rows.n_rows
        self.predictors = predictors
        self.varying = rows.varying(predictors)
        self.values = df.selectExpr(
            *(f"double({quoted(name)})" for name in (label, *self.varying))
        )
        norms = np.array([rows.norm(name) for name in self.varying])
        _, singular_values, vt = np.linalg.svd(
            rows.centred(self.varying) / norms, full_matrices=False
        )
        rank_mask = singular_values > COLLINEARITY_TOLERANCE
        self.means = means = np.array([rows.mean(name) for name in self.varying])
        self.basis = basis = (
            vt[rank_mask].T
            / singular_values[rank_mask]
            / norms[:, None]
            * math.sqrt(rows.n_rows)
        )
        self.size = 1 + basis.shape[1]

        def linearise(batch, params, smoothing):
            """Return the design matrix, residuals, loss derivatives and weights per damping factor."""
            data = np.column_stack([column.to_numpy() for column in batch.columns])
            design = np.column_stack(
                [np.ones(len(data)), (data[:, 1:] - means) @ basis]
            )
            residuals = data[:, 0] - design @ params
            losses = np.hypot(residuals, smoothing)
            weights = (
                np.outer(1 - _DAMPING_FACTORS, (smoothing / losses) ** 2)
                + _DAMPING_FACTORS[:, None]
            ) / losses
            return design, residuals, residuals / losses, weights

        self._linearise = linearise

    def directions(
        self, params: np.ndarray, smoothing: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a search direction for each damping factor in one pass.

        Also returns whether each direction's linear system was solved exactly.
        """
        linearise = self._linearise

        def compute_gradient_and_hessians(batch):
            design, _, derivatives, weights = linearise(batch, params, smoothing)
            return np.append(
                derivatives @ design, [(design.T * w) @ design for w in weights]
            )

        averages = (
            aggregate_batches(self.values, compute_gradient_and_hessians).sums
            / self.n_rows
        )
        gradient = averages[: self.size]
        hessians = averages[self.size :].reshape(-1, *[self.size] * 2)
        solutions = np.array(
            [np.linalg.lstsq(hessian, gradient)[0] for hessian in hessians]
        )
        solver_residuals = np.einsum("dij,dj->di", hessians, solutions) - gradient
        return solutions, np.abs(solver_residuals).max(axis=1) < 1e-9

    def trials(
        self, params: np.ndarray, smoothing: float, directions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Evaluate the smoothed loss and MAE for every direction and step size in one pass.

        Also returns each direction's lower bound, and how much the smoothing weakens the bounds.
        """
        linearise = self._linearise

        def evaluate_candidates(batch):
            design, residuals, derivatives, weights = linearise(
                batch, params, smoothing
            )
            prediction_deltas = directions @ design.T
            new_residuals = (
                residuals - _LENGTHS[:, None] * prediction_deltas[:, None, :]
            )
            # The dual multipliers are orthogonal to the design matrix. Scaled into [-1, 1], their
            # dot product with the residuals is the same for every model and is a lower bound on
            # its absolute error.
            multipliers = derivatives - weights * prediction_deltas
            return np.concatenate(
                [
                    np.sqrt(new_residuals * new_residuals + smoothing * smoothing)
                    .sum(axis=2)
                    .ravel(),
                    np.abs(new_residuals).sum(axis=2).ravel(),
                    multipliers @ residuals,
                    np.abs(multipliers).max(axis=1),
                    [np.abs(residuals).sum() - derivatives @ residuals],
                ]
            )

        totals = aggregate_batches(self.values, evaluate_candidates)
        n_trials = len(_DAMPING_FACTORS) * len(_LENGTHS)
        offsets = np.cumsum(
            [n_trials, n_trials, len(_DAMPING_FACTORS), len(_DAMPING_FACTORS)]
        )
        smoothed_losses, maes, dual_objectives, _, (slack,) = np.split(
            totals.sums / self.n_rows, offsets
        )
        max_multipliers = np.split(totals.peaks, offsets)[3]
        return (
            smoothed_losses,
            maes,
            dual_objectives / np.maximum(max_multipliers, 1.0),
            slack,
        )

    def model(self, params: np.ndarray) -> LinearModel:
        """Convert whitened parameters to a linear model of the original predictors."""
        slopes = self.basis @ params[1:]
        coefficients = dict.fromkeys(self.predictors, 0.0)
        coefficients.update(zip(self.varying, slopes.tolist(), strict=True))
        return LinearModel(float(params[0] - self.means @ slopes), coefficients)


def fit_median_regression(
    df: DataFrame, predictors: Sequence[str], label: str, tolerance: float = 0.004
) -> MedianFit | None:
    """Fit to within a relative ``tolerance`` of the optimal MAE, or return None for empty input.

    ``df`` must have no missing values. It is scanned many times, so pass a stored or cached table.
    Raises ``ArithmeticError`` if the fit stalls before the duality gap is within tolerance.
    """
    quartile_aggs = {
        f"q{percent}": Quantile(label, percent / 100) for percent in (25, 50, 75)
    }
    scatter, quartiles = run_in_parallel(
        df.sparkSession,
        lambda: compute_scatter(df, [*predictors, label]),
        lambda: summarize(df, [], **quartile_aggs).first(),
    )
    if scatter.n_rows == 0:
        return None
    problem = _WhitenedProblem(df, scatter, predictors, label)
    params = np.append(quartiles.q50, np.zeros(problem.size - 1))
    smoothing = (
        (quartiles.q75 - quartiles.q25) / 4
        or scatter.norm(label) / math.sqrt(scatter.n_rows)
        or 1.0
    )
    abs_tolerance = 1e-13 * (abs(quartiles.q50) + smoothing)
    best_params = params
    best_mae = math.inf
    lower_bound = 0.0

    duality_gaps: list[float] = []
    while True:
        directions, is_exact = problem.directions(params, smoothing)
        smoothed_losses, maes, bounds, slack = problem.trials(
            params, smoothing, directions
        )
        candidates = params + (_LENGTHS[:, None] * directions[:, None, :]).reshape(
            -1, problem.size
        )
        params = candidates[smoothed_losses.argmin()]
        if maes.min() < best_mae:
            best_params = candidates[maes.argmin()]
            best_mae = float(maes.min())
        lower_bound = float(bounds[is_exact].max(initial=lower_bound))
        if best_mae <= (1 + tolerance) * lower_bound + abs_tolerance:
            return MedianFit(
                problem.model(best_params), best_mae, lower_bound, scatter.n_rows
            )
        duality_gaps.append(best_mae - lower_bound)
        if (
            len(duality_gaps) > _PATIENCE
            and not duality_gaps[-1] < 0.99 * duality_gaps[-1 - _PATIENCE]
        ):
            raise ArithmeticError(
                f"The fit stalled at error {best_mae:g}, bound {lower_bound:g}."
            )
        # Reduce the smoothing once it, rather than the distance from the optimum, limits the bound.
        if slack > max(tolerance * best_mae / 4, (best_mae - lower_bound) / 10):
            smoothing /= 4
