"""End-to-end preparation jobs. Each accepts ``Recipe`` and ``InputFiles`` fields as options."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lotline import filesystem
from lotline.operators.impute import ImputeStrategy
from lotline.operators.tuning import repartition_small_scan
from lotline.plans.columns import KEY_COLUMNS, RAW_COLUMNS
from lotline.plans.files.imports import RECORD_TYPES, read_deliveries
from lotline.plans.inputs import Inputs, read_inputs
from lotline.plans.preparation.recipe import Recipe, prepare
from lotline.sources.deliveries import malformed_lines, typed_records
from lotline.sources.tables import InputFiles, Source, as_input_files, read_table
from lotline.workspace import new_folder, write_and_reload


def _run(
    spark: SparkSession,
    source: Source,
    destination: str | None,
    recipe: Recipe,
    **options,
) -> DataFrame:
    read_options = {
        name: options.pop(name) for name in vars(InputFiles()) if name in options
    }
    files = replace(as_input_files(source), **read_options)
    inputs = read_inputs(spark, files)
    inputs = replace(
        inputs, listings=repartition_small_scan(inputs.listings, KEY_COLUMNS)
    )

    def count_quarantined() -> dict[str, int]:
        path = f"{files.quarantine}/listings"
        has_quarantine = files.quarantine and filesystem.exists(spark, path)
        return (
            {"n_malformed": spark.read.parquet(path).count()} if has_quarantine else {}
        )

    destination = destination or new_folder(spark, "prepared")
    return prepare(inputs, destination, replace(recipe, **options), count_quarantined)


def prepare_flat(
    spark: SparkSession, source: Source, destination: str | None = None, **options
) -> DataFrame:
    """Write robust-scaled train and test CSV files using an exact 80/20 split.

    Invalid prices are imputed with the median of homes with the same bed and bath counts.
    ``training_processed`` and ``test_processed`` contain the ten predictors followed by the price.
    """
    return _run(spark, source, destination, Recipe(), **options).drop("price_imputed")


def prepare_flat_global_median(
    spark: SparkSession, source: Source, destination: str | None = None, **options
) -> DataFrame:
    """Run ``prepare_flat``, imputing invalid prices with the global median."""
    recipe = Recipe(price_rule=ImputeStrategy.GLOBAL_MEDIAN)
    return _run(spark, source, destination, recipe, **options).drop("price_imputed")


def prepare_flat_no_leakage(
    spark: SparkSession, source: Source, destination: str | None = None, **options
) -> DataFrame:
    """Run ``prepare_flat``, splitting first so test rows cannot leak into fitted statistics."""
    return _run(spark, source, destination, Recipe(split_first=True), **options)


def prepare_vector(
    spark: SparkSession, source: Source, destination: str | None = None, **options
) -> DataFrame:
    """Write standard-scaled feature vectors and their prices as Parquet, ready for MLlib.

    Invalid prices are imputed with the group median. Each listing is assigned to ``test_vectors``
    with probability 0.2, otherwise to ``training_vectors``. The returned DataFrame has the vector
    unpacked into named columns.
    """
    recipe = Recipe(
        exact_split=False,
        vector_format="parquet",
        folders=("training_vectors", "test_vectors"),
    )
    return _run(spark, source, destination, recipe, **options).drop("price_imputed")


def prepare_vector_group_first(
    spark: SparkSession, source: Source, destination: str | None = None, **options
) -> DataFrame:
    """Write standard-scaled vectors as one train and one test CSV file, in the fewest passes.

    Invalid prices are imputed with the group's first price, and medians are approximate. Output is
    written to ``training_imputed_csv`` and ``test_imputed_csv``; pass ``single_file=False`` to
    keep separate part files.
    """
    recipe = Recipe(
        price_rule=ImputeStrategy.GROUP_FIRST,
        exact=False,
        exact_split=False,
        vector_format="csv",
        folders=("training_imputed_csv", "test_imputed_csv"),
        single_file=True,
    )
    return _run(spark, source, destination, recipe, **options).drop("price_imputed")


def prepare_flat_from_csv(
    spark: SparkSession, source: Source, destination: str | None = None, **options
) -> DataFrame:
    """Run ``prepare_flat`` on the delivered CSV files, writing malformed lines to ``quarantine``.

    Source IDs may be duplicated or missing, so records are keyed by file and line number.
    """
    destination = destination or new_folder(spark, "prepared")
    stores, zip_coords = (
        read_table(spark, source, name) for name in ("stores", "zip_coords")
    )
    records = read_deliveries(spark, source)
    types = {name: RECORD_TYPES[name] for name in (*KEY_COLUMNS, *RAW_COLUMNS)}
    inputs = Inputs(typed_records(records, types), stores, zip_coords)

    def quarantine_malformed() -> dict[str, int]:
        return {
            "n_malformed": write_and_reload(
                malformed_lines(records), f"{destination}/quarantine"
            ).count()
        }

    recipe = Recipe(keys=("file_id", "line_number", *KEY_COLUMNS), **options)
    return prepare(inputs, destination, recipe, quarantine_malformed).drop(
        "line_number", "price_imputed"
    )
