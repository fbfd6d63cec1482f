"""The preparation pipeline shared by all end-to-end jobs, and its configuration."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull

from lotline.operators import split
from lotline.operators.impute import Imputer, ImputeStrategy
from lotline.operators.scaling import RobustColumnScaler
from lotline.operators.split import TEST, TRAIN, filter_split
from lotline.operators.vectors import FEATURES, unpack_vector
from lotline.plans.cleaning.cleaner import fit_price_and_lot_imputers
from lotline.plans.cleaning.fields import parse_fields
from lotline.plans.cleaning.locations import Locations, is_kept
from lotline.plans.columns import (
    KEY_COLUMNS,
    LABEL,
    MODEL_COLUMNS,
    PREDICTORS,
    SCALED_COLUMNS,
)
from lotline.plans.features.scaling import build_vector_pipeline
from lotline.plans.inputs import Inputs
from lotline.plans.quality.validation import require_unique_zips
from lotline.sources.csv_files import write_csv
from lotline.sources.feature_files import FileFormat, write_features
from lotline.sources.reports import write_report
from lotline.workspace import run_in_parallel, stage


@dataclass(frozen=True)
class Recipe:
    """Configuration for preparing train and test sets from listings.

    price_rule      imputation strategy for invalid prices
    exact           compute exact medians and quartiles instead of one-pass approximations
    exact_split     hold out exactly ``test_fraction`` of the rows instead of sampling each row
                    with that probability
    keys            key columns that identify a row and determine its split assignment
    split_first     split first and fit the imputers on train rows only; otherwise test rows
                    influence the imputed prices and lot sizes, but never the scaler
    vector_format   file format for standard-scaled vectors, or None for robust-scaled CSV columns
    folders         train and test output folder names
    single_file     write one file per output instead of one per task
    """

    price_rule: ImputeStrategy | str = ImputeStrategy.GROUP_MEDIAN
    exact: bool = True
    exact_split: bool = True
    keys: tuple[str, ...] = KEY_COLUMNS
    test_fraction: float = split.TEST_FRACTION
    seed: int = split.SEED
    split_first: bool = False
    vector_format: FileFormat | None = None
    folders: tuple[str, str] = ("training_processed", "test_processed")
    single_file: bool = False


def prepare(
    inputs: Inputs,
    destination: str,
    recipe: Recipe,
    side_output: Callable[[], Mapping[str, int]] = dict,
) -> DataFrame:
    """Clean, split and scale the listings, and write train, test and ``run_report``.

    The raw listings are read once. Nothing is written to ``destination`` unless the inputs pass
    validation, and all outputs are overwritten, so an interrupted run is safe to retry.
    ``side_output`` runs in parallel with the writes, and its counts are added to the report.
    Returns the written rows with their keys, ``split`` and ``price_imputed``.
    """
    spark = inputs.listings.sparkSession
    locations, _ = run_in_parallel(
        spark,
        lambda: Locations.of(inputs.stores, inputs.zip_coords),
        lambda: require_unique_zips(inputs.zip_coords),
    )
    enriched, counts = _stage_and_count(
        locations.attach(parse_fields(inputs.listings)), recipe
    )
    split_df, price_imputer, lot_imputer = _split_and_fit_imputers(enriched, recipe)
    lots_imputed = lot_imputer.transform(split_df)
    robust_scaler = RobustColumnScaler(SCALED_COLUMNS, exact=recipe.exact)
    scaler = (build_vector_pipeline() if recipe.vector_format else robust_scaler).fit(
        filter_split(lots_imputed, TRAIN)
    )
    scaled = scaler.transform(
        price_imputer.transform(lots_imputed.withColumn("price_imputed", isnull(LABEL)))
    )
    columns = (FEATURES, LABEL) if recipe.vector_format else MODEL_COLUMNS
    train_path, test_path = (f"{destination}/{folder}" for folder in recipe.folders)
    side_output_counts, *_ = run_in_parallel(
        spark,
        side_output,
        lambda: _write(
            filter_split(scaled, TRAIN).select(*columns), train_path, recipe
        ),
        lambda: _write(filter_split(scaled, TEST).select(*columns), test_path, recipe),
    )
    write_report(spark, {**counts, **side_output_counts}, f"{destination}/run_report")

    result = scaled.select(*recipe.keys, "split", *columns, "price_imputed")
    return unpack_vector(result, PREDICTORS) if recipe.vector_format else result


def _stage_and_count(
    listings: DataFrame, recipe: Recipe
) -> tuple[DataFrame, dict[str, int]]:
    """Stage the parsed listings and collect the report's row counts in the same pass."""
    split_df = split.split_weighted(
        listings, recipe.keys, recipe.test_fraction, recipe.seed
    )
    observation = Observation()
    observed = split_df.observe(
        observation,
        count("*").alias("n_loaded"),
        count_if(col("is_sold") == 1).alias("n_sold"),
        count_if(is_kept()).alias("n_kept"),
        count_if(is_kept() & (col("split") == TEST)).alias("n_test"),
    )
    staged = stage(observed.drop("zip_code", "split"), "located")
    counts = observation.get
    if recipe.exact_split:
        counts["n_test"] = split.exact_test_size(counts["n_kept"], recipe.test_fraction)
    return staged, counts | {"n_train": counts["n_kept"] - counts["n_test"]}


def _split_and_fit_imputers(
    listings: DataFrame, recipe: Recipe
) -> tuple[DataFrame, Imputer, Imputer]:
    """Return the valid rows with a ``split`` column, and the fitted price and lot size imputers."""
    valid_df = listings.filter(is_kept())

    def fit_imputers(df: DataFrame) -> list[Imputer]:
        return fit_price_and_lot_imputers(
            df, recipe.price_rule, exact=recipe.exact, keys=recipe.keys
        )

    if recipe.split_first:
        split_df = _split(valid_df, recipe)
        return split_df, *fit_imputers(filter_split(split_df, TRAIN))
    steps = (lambda: _split(valid_df, recipe), lambda: fit_imputers(listings))
    split_df, imputers = run_in_parallel(listings.sparkSession, *steps)
    return split_df, *imputers


def _split(df: DataFrame, recipe: Recipe) -> DataFrame:
    split_fn = split.split_exact if recipe.exact_split else split.split_weighted
    return split_fn(df, recipe.keys, recipe.test_fraction, recipe.seed)


def _write(df: DataFrame, path: str, recipe: Recipe) -> None:
    if recipe.vector_format:
        write_features(
            df, path, PREDICTORS, recipe.vector_format, single_file=recipe.single_file
        )
    else:
        write_csv(df, path, single_file=recipe.single_file)
