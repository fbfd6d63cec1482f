"""Two-way fixed effects least squares without dummy variables.

Rows are aggregated in one pass into one cell per pair of factor levels. The *absorbed* factor is
removed exactly by demeaning within each of its levels. The effects of the *crossed* factor are
then solved by conjugate gradients over the cells. The slopes come from the regressors and label
with both factors partialled out (Frisch-Waugh-Lovell). Effects stay in DataFrames, so either
factor can have arbitrarily high cardinality.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, expr, struct

from lotline.operators.lookup import Lookup
from lotline.workspace import checkpoint

_CONVERGENCE_TOLERANCE = 1e-16
_SINGULARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class FixedEffectsFit:
    """Result of a fixed effects fit. ``slopes`` is None unless every slope is identified."""

    slopes: dict[str, float] | None
    n_rows: int
    n_absorbed: int


def fit_fixed_effects(
    df: DataFrame,
    label: str,
    regressors: Sequence[str],
    absorbed: Sequence[str],
    crossed: Sequence[str],
) -> FixedEffectsFit:
    """Fit ``label = effect(absorbed) + effect(crossed) + slopes * regressors`` on complete rows."""
    variables = [*regressors, label]
    n_vars = len(variables)
    cells = checkpoint(_aggregate_cells(df, variables, absorbed, crossed))
    n_rows, n_absorbed = cells.selectExpr("sum(n)", "count(DISTINCT absorbed)").first()
    if not n_rows:
        return FixedEffectsFit(None, 0, 0)

    within_cells = _compute_sums(cells, "n * covariance{i}", n_vars * n_vars).reshape(
        n_vars, n_vars
    )
    demeaned = _demean_cells(cells, "mean{i}", n_vars)
    magnitudes = _compute_sums(cells, "n * mean{i} * mean{i}", n_vars)
    scale = (
        np.diag(within_cells + _compute_cross_products(demeaned, n_vars))
        + 1e-12 * magnitudes
    )
    scale += np.finfo(float).tiny
    effects = _solve_level_effects(cells, demeaned, _CONVERGENCE_TOLERANCE * scale)
    residuals = _demean_cells(effects.attach(cells), "mean{i} - effect{i}", n_vars)
    residual_products = within_cells + _compute_cross_products(residuals, n_vars)

    gram_matrix = residual_products[:-1, :-1]
    norms = np.sqrt(scale[:-1])
    slopes = None
    if (
        np.linalg.eigvalsh(gram_matrix / np.outer(norms, norms))[0]
        > _SINGULARITY_TOLERANCE
    ):
        solution = np.linalg.solve(gram_matrix, residual_products[:-1, -1])
        slopes = dict(zip(regressors, solution.tolist(), strict=True))
    return FixedEffectsFit(slopes, n_rows, n_absorbed)


def _aggregate_cells(
    df: DataFrame,
    variables: Sequence[str],
    absorbed: Sequence[str],
    crossed: Sequence[str],
) -> DataFrame:
    pairs = itertools.product(variables, repeat=2)
    return df.groupBy(
        struct(*absorbed).alias("absorbed"), struct(*crossed).alias("level")
    ).agg(
        count("*").alias("n"),
        *(avg(name).alias(f"mean{i}") for i, name in enumerate(variables)),
        *(
            covar_pop(*sorted(pair)).alias(f"covariance{i}")
            for i, pair in enumerate(pairs)
        ),
    )


def _expand_formula(formula: str, n_vars: int) -> list[str]:
    """Render ``formula`` once per variable, substituting the variable's index for ``{i}``."""
    return [formula.format(i=index) for index in range(n_vars)]


def _compute_sums(df: DataFrame, formula: str, n_vars: int) -> np.ndarray:
    return np.array(df.selectExpr(*_expand_formula(f"sum({formula})", n_vars)).first())


def _compute_cross_products(demeaned: DataFrame, n_vars: int) -> np.ndarray:
    sums = [
        f"sum(n * left{a} * left{b})"
        for a, b in itertools.product(range(n_vars), repeat=2)
    ]
    return np.reshape(demeaned.selectExpr(*sums).first(), (n_vars, n_vars))


def _demean_cells(cells: DataFrame, formula: str, n_vars: int) -> DataFrame:
    """Compute ``left{i}`` per cell: ``formula`` minus its absorbed group's row-weighted mean."""
    values = cells.selectExpr(
        "absorbed", "level", "n", *_expand_formula(formula + " AS value{i}", n_vars)
    )
    mean_exprs = map(
        expr, _expand_formula("sum(n * value{i}) / sum(n) AS centre{i}", n_vars)
    )
    group_means = Lookup(values.groupBy("absorbed").agg(*mean_exprs), ["absorbed"])
    residual_exprs = _expand_formula("value{i} - centre{i} AS left{i}", n_vars)
    return group_means.attach(values).selectExpr("level", "n", *residual_exprs)


def _aggregate_by_level(demeaned: DataFrame, prefix: str, n_vars: int) -> DataFrame:
    totals = map(expr, _expand_formula("sum(n * left{i}) AS " + prefix + "{i}", n_vars))
    return demeaned.groupBy("level").agg(F.sum("n").alias("rows"), *totals)


def _solve_level_effects(
    cells: DataFrame, demeaned: DataFrame, tolerance: np.ndarray
) -> Lookup:
    """Solve each crossed level's ``effect{i}`` by row-count-preconditioned conjugate gradients."""
    n_vars = len(tolerance)

    def update_state(
        state: DataFrame, factors: np.ndarray, **formulas: str
    ) -> DataFrame:
        return state.withColumns(
            {
                f"{name}{i}": expr(formula.format(i=i, factor=f"{factor!r}D"))
                for name, formula in formulas.items()
                for i, factor in enumerate(factors.tolist())
            }
        )

    initial_state = _aggregate_by_level(demeaned, "gradient", n_vars)
    state = checkpoint(
        update_state(initial_state, tolerance, effect="0D", direction="0D")
    )
    prev_sq_norm = np.ones(n_vars)
    # In exact arithmetic, the method converges in at most one iteration per level.
    for _ in range(10 * state.count() + 10):
        sq_norm = _compute_sums(state, "gradient{i} * gradient{i} / rows", n_vars)
        active = sq_norm > tolerance
        if not active.any():
            return Lookup(state, ["level"])
        beta = np.divide(sq_norm, prev_sq_norm, out=np.zeros(n_vars), where=active)
        state = update_state(
            state, beta, direction="gradient{i} / rows + {factor} * direction{i}"
        )
        projected = _demean_cells(
            Lookup(state, ["level"]).attach(cells), "direction{i}", n_vars
        )
        state = checkpoint(
            state.join(
                _aggregate_by_level(projected, "response", n_vars).drop("rows"), "level"
            )
        )
        curvature = _compute_sums(state, "direction{i} * response{i}", n_vars)
        state = update_state(
            state,
            np.divide(sq_norm, curvature, out=np.zeros(n_vars), where=active),
            effect="effect{i} + {factor} * direction{i}",
            gradient="gradient{i} - {factor} * response{i}",
        ).drop(*_expand_formula("response{i}", n_vars))
        prev_sq_norm = sq_norm
    raise ArithmeticError("The crossed factor's levels did not converge.")
