"""Jobs that fit, save and apply the scalers. Six predictors are scaled and four pass through."""

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession

from lotline.operators.scaling import RobustColumnScaler, StandardColumnScaler
from lotline.operators.split import TRAIN, filter_split, split_exact, split_weighted
from lotline.operators.vectors import (
    FEATURES,
    OnMissing,
    build_assembler,
    vector_elements,
)
from lotline.plans.cleaning.cleaner import read_cleaned, read_old_and_new
from lotline.plans.columns import (
    KEY_COLUMNS,
    LABEL,
    MODEL_COLUMNS,
    PREDICTORS,
    SCALED_COLUMNS,
    UNSCALED_COLUMNS,
)
from lotline.sources.tables import Source
from lotline.workspace import new_folder


def build_vector_pipeline() -> Pipeline:
    """Build a pipeline that applies standard scaling, then assembles all ten predictors."""
    return Pipeline(
        stages=[StandardColumnScaler(SCALED_COLUMNS), build_assembler(PREDICTORS)]
    )


def fit_on_train(estimator: Estimator, rows: DataFrame) -> DataFrame:
    """Fit the estimator on the training split and use the model to transform both splits."""
    return estimator.fit(filter_split(rows, TRAIN)).transform(rows)


def _read_predictors(spark: SparkSession, source: Source) -> DataFrame:
    return read_cleaned(spark, source, rule=None).select(*KEY_COLUMNS, *PREDICTORS)


def _with_label(vectors: DataFrame, *extra_columns: str) -> DataFrame:
    return vectors.select(
        *KEY_COLUMNS, *extra_columns, vector_elements().alias(FEATURES), LABEL
    )


def _fit_and_save(
    spark: SparkSession, source: Source, destination: str | None, scaler: Estimator
) -> DataFrame:
    model = scaler.fit(_read_predictors(spark, source))
    model.write().overwrite().save(
        f"{destination or new_folder(spark, 'scaler_fit')}/scaler"
    )
    return model.summary(spark)


def robust_fit(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fit a robust scaler using exact quartiles and save it to ``scaler``."""
    return _fit_and_save(spark, source, destination, RobustColumnScaler(SCALED_COLUMNS))


def robust_fit_approx(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fit a robust scaler in one pass (rank error up to n/10,000) and save it to ``scaler``."""
    return _fit_and_save(
        spark, source, destination, RobustColumnScaler(SCALED_COLUMNS, exact=False)
    )


def standard_fit(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Fit a standard scaler and save it to ``scaler``."""
    return _fit_and_save(
        spark, source, destination, StandardColumnScaler(SCALED_COLUMNS)
    )


def _apply_to_new_listings(
    spark: SparkSession, source: Source, destination: str | None, estimator: Estimator
) -> DataFrame:
    path = f"{destination or new_folder(spark, 'new_listings')}/scaler"
    existing_listings, new_listings = read_old_and_new(spark, source)
    model = estimator.fit(existing_listings)
    model.write().overwrite().save(path)
    return type(model).load(path).transform(new_listings)


def robust_transform_new_listings(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Robust-scale new listings with a model fit on existing ones and reloaded from ``scaler``."""
    scaled = _apply_to_new_listings(
        spark, source, destination, RobustColumnScaler(SCALED_COLUMNS)
    )
    return scaled.select(*KEY_COLUMNS, *MODEL_COLUMNS)


def standard_transform_new_listings(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Scale and vectorize new listings with a saved pipeline fit on the existing listings."""
    return _with_label(
        _apply_to_new_listings(spark, source, destination, build_vector_pipeline())
    )


def robust_transform(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the exact split, then robust-scale the six predictors using training quartiles."""
    rows = split_exact(_read_predictors(spark, source), KEY_COLUMNS)
    return fit_on_train(RobustColumnScaler(SCALED_COLUMNS), rows).select(
        *KEY_COLUMNS, "split", *SCALED_COLUMNS
    )


def standard_transform(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the weighted split, then divide the six predictors by training standard deviations."""
    rows = split_weighted(_read_predictors(spark, source), KEY_COLUMNS)
    return fit_on_train(StandardColumnScaler(SCALED_COLUMNS), rows).select(
        *KEY_COLUMNS, "split", *SCALED_COLUMNS
    )


def scaled_predictors(spark: SparkSession, source: Source) -> DataFrame:
    """Robust-scale the full cleaned table, for tasks that need no test set, such as clustering."""
    predictors = _read_predictors(spark, source)
    return RobustColumnScaler(SCALED_COLUMNS).fit(predictors).transform(predictors)


def split_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the scaling and assembly pipeline on the training split and transform both splits."""
    rows = split_weighted(read_cleaned(spark, source), KEY_COLUMNS)
    return _with_label(fit_on_train(build_vector_pipeline(), rows), "split")


def assemble_vector(
    spark: SparkSession, source: Source, *, on_missing: OnMissing = "skip"
) -> DataFrame:
    """Assemble the ten unscaled predictors into a vector, for models that reject missing values.

    Rows with missing values are skipped unless ``on_missing`` is ``keep`` or ``error``.
    """
    assembler = build_assembler(PREDICTORS, on_missing=on_missing)
    return _with_label(assembler.transform(read_cleaned(spark, source)))


def concat_vector(spark: SparkSession, source: Source) -> DataFrame:
    """Return a vector of the six measurements and one with the other four predictors appended."""
    with_measurements = build_assembler(SCALED_COLUMNS, "measurements").transform(
        _read_predictors(spark, source)
    )
    assembled = build_assembler(["measurements", *UNSCALED_COLUMNS]).transform(
        with_measurements
    )
    vectors = {name: vector_elements(name) for name in ("measurements", FEATURES)}
    return assembled.withColumns(vectors).select(*KEY_COLUMNS, *vectors)
