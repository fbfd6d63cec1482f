"""Interpretable linear models, trained on cleaned rows with an observed price and no nulls."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log

from lotline.functions.columns import all_not_null
from lotline.models.least_squares import INTERCEPT, LinearModel, fit_least_squares
from lotline.models.median_regression import fit_median_regression
from lotline.models.moments import Scatter, compute_scatter
from lotline.plans.cleaning.cleaner import read_cleaned, read_old_and_new
from lotline.plans.columns import LABEL, MODEL_COLUMNS, PREDICTORS
from lotline.sources.tables import Source
from lotline.workspace import run_in_parallel, new_folder, small_table

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
_LOG_PRICE = "log_price"


def _compute_log_price_stats(cleaned: DataFrame) -> Scatter:
    return compute_scatter(
        cleaned.withColumn(_LOG_PRICE, log(LABEL)), [*PREDICTORS, _LOG_PRICE]
    )


def _build_coefficient_table(
    spark: SparkSession,
    model: LinearModel | None,
    measure: str,
    score: float | None,
    n_rows: int,
) -> DataFrame:
    """Return one row per model term, with ``score`` in the column named by ``measure``."""
    terms = model.terms() if model else dict.fromkeys((*PREDICTORS, INTERCEPT))
    rows = [(term, coefficient, score, n_rows) for term, coefficient in terms.items()]
    schema = f"term string, coefficient double, {measure} double, n_rows bigint"
    return small_table(spark, rows, schema)


def price_linear_model(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Regress log price on the predictors, and save the model as ``linear_model``."""
    destination = destination or new_folder(spark, "price_linear_model")
    stats = _compute_log_price_stats(read_cleaned(spark, source, rule=None))
    model = fit_least_squares(stats, PREDICTORS, _LOG_PRICE)
    if model is None:
        return _build_coefficient_table(spark, None, "r_squared", None, 0)
    model.save(spark, f"{destination}/linear_model")
    return _build_coefficient_table(
        spark, model, "r_squared", model.r_squared(stats, _LOG_PRICE), stats.n_rows
    )


def predictor_ablation(spark: SparkSession, source: Source) -> DataFrame:
    """Report R-squared after dropping each predictor in turn. All eleven fits share one pass."""
    stats = _compute_log_price_stats(read_cleaned(spark, source, rule=None))

    def score_without(excluded: str) -> float | None:
        remaining = [name for name in PREDICTORS if name != excluded]
        model = fit_least_squares(stats, remaining, _LOG_PRICE)
        return model.r_squared(stats, _LOG_PRICE) if model else None

    full_score = score_without("none")
    # Cap the scores so floating-point error cannot make a reduced model beat the full model.
    scores = {
        name: None if full_score is None else min(score_without(name), full_score)
        for name in PREDICTORS
    }
    rows = [
        (name, score, stats.n_rows)
        for name, score in {"none": full_score, **scores}.items()
    ]
    return small_table(spark, rows, "left_out string, r_squared double, n_rows bigint")


def price_model_tuning(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Choose a ridge penalty by training on the old listings and validating on the new ones.

    Ties go to the larger penalty. The best model is saved as ``linear_model``.
    """
    destination = destination or new_folder(spark, "price_model_tuning")
    cleaned = read_old_and_new(spark, source, rule=None)
    train_stats, validation_stats = run_in_parallel(
        spark, *(partial(_compute_log_price_stats, df) for df in cleaned)
    )
    models = {
        p: fit_least_squares(train_stats, PREDICTORS, _LOG_PRICE, p) for p in penalties
    }
    errors = {
        penalty: [
            model.rmse(stats, _LOG_PRICE) if model else None
            for stats in (train_stats, validation_stats)
        ]
        for penalty, model in models.items()
    }
    candidates = [penalty for penalty in penalties if errors[penalty][1] is not None]
    best_penalty = min(
        candidates, key=lambda penalty: (errors[penalty][1], -penalty), default=None
    )
    if best_penalty is not None:
        models[best_penalty].save(spark, f"{destination}/linear_model")
    rows = [
        (penalty, *errors[penalty], penalty == best_penalty) for penalty in penalties
    ]
    schema = (
        "penalty double, train_rmse double, validation_rmse double, is_best boolean"
    )
    return small_table(spark, rows, schema)


def price_median_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear model of the median price in dollars, which extreme prices cannot drag away.

    Its mean absolute error is proved to be within 0.4% of the least possible.
    """
    cleaned = read_cleaned(spark, source, rule=None)
    fit = fit_median_regression(
        cleaned.filter(all_not_null(MODEL_COLUMNS)), PREDICTORS, LABEL
    )
    if fit is None:
        return _build_coefficient_table(spark, None, "mean_abs_error", None, 0)
    return _build_coefficient_table(
        spark, fit.model, "mean_abs_error", fit.mean_abs_error, fit.n_rows
    )
