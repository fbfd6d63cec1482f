"""Streaming feature preparation and price scoring, using statistics that are fitted only once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotline import filesystem
from lotline.operators.scaling import RobustColumnScaler, RobustColumnScalerModel
from lotline.operators.split import TEST, TRAIN, filter_split, split_weighted
from lotline.plans.cleaning.cleaner import Cleaner
from lotline.plans.cleaning.locations import Locations
from lotline.plans.columns import (
    KEY_COLUMNS,
    MODEL_COLUMNS,
    RAW_COLUMNS,
    SCALED_COLUMNS,
    UNSCALED_COLUMNS,
)
from lotline.plans.inputs import Inputs, read_inputs
from lotline.plans.pricing.price_model import PriceModel
from lotline.sources.tables import Source
from lotline.streaming.feed import deduplicate_changes, read_changes
from lotline.streaming.runner import read_batches, run
from lotline.workspace import run_in_parallel, new_folder, stage, write_and_reload

_PREPARED_SCHEMA = ", ".join(
    [
        "change_id bigint, listing_id bigint, split string",
        *(
            f"{name} {'int' if name in UNSCALED_COLUMNS else 'double'}"
            for name in MODEL_COLUMNS
        ),
    ]
)
_PREDICTIONS_SCHEMA = (
    "change_id bigint, listing_id bigint, asking_price double, predicted_price double"
)


def _fit_once(
    spark: SparkSession,
    source: Source,
    path: str,
    fit_and_save: Callable[[Inputs], Cleaner],
) -> Locations:
    """Run ``fit_and_save`` unless a previous run completed it; return the current ZIP lookups."""
    if filesystem.is_complete(spark, path):
        return Locations.read(spark, source)
    cleaner = fit_and_save(read_inputs(spark, source))
    filesystem.mark_complete(spark, path)
    return cleaner.locations


def _read_listing_upserts(spark: SparkSession, source: Source) -> DataFrame:
    changes = read_changes(spark, source, *RAW_COLUMNS)
    return deduplicate_changes(
        changes.filter("NOT is_removed").select("change_id", *KEY_COLUMNS, *RAW_COLUMNS)
    )


def stream_prepare_listings(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Clean and scale each change, and append it to ``prepared/split=train`` or ``split=test``.

    The first run fits the medians and scaler on the stored listings and saves them to
    ``fitted``. All changes to a listing are assigned to the same split.
    """
    destination = destination or new_folder(spark, "stream_prepare_listings")
    fitted_path = f"{destination}/fitted"

    def fit_and_save(inputs: Inputs) -> Cleaner:
        cleaner, cleaned = Cleaner.fit_staged(inputs)
        scaler, _ = run_in_parallel(
            spark,
            lambda: RobustColumnScaler(SCALED_COLUMNS).fit(cleaned),
            lambda: cleaner.save(spark, f"{fitted_path}/medians"),
        )
        scaler.write().overwrite().save(f"{fitted_path}/scaler")
        return cleaner

    locations = _fit_once(spark, source, fitted_path, fit_and_save)
    cleaner = Cleaner.load(spark, f"{fitted_path}/medians", locations)
    scaler = RobustColumnScalerModel.load(f"{fitted_path}/scaler")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared = split_weighted(
            scaler.transform(cleaner.transform(stage(batch_df, "changes"))), KEY_COLUMNS
        )

        def write_split(split_name: str) -> None:
            path = f"{destination}/prepared/split={split_name}/batch={batch_id}"
            write_and_reload(
                filter_split(prepared, split_name).select(
                    "change_id", *KEY_COLUMNS, *MODEL_COLUMNS
                ),
                path,
            )

        run_in_parallel(spark, lambda: write_split(TRAIN), lambda: write_split(TEST))

    run(_read_listing_upserts(spark, source), write_batch, destination, every)
    return read_batches(spark, f"{destination}/prepared", _PREPARED_SCHEMA)


def stream_price_scoring(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Predict a price for each change, and append it with the asking price to ``predictions``.

    The first run trains the model on the stored listings and saves it to ``price_model``.
    """
    destination = destination or new_folder(spark, "stream_price_scoring")
    model_path = f"{destination}/price_model"

    def fit_and_save(inputs: Inputs) -> Cleaner:
        fitted_model, _ = PriceModel.fit_all(inputs)
        fitted_model.save(spark, model_path)
        return fitted_model.cleaner

    model = PriceModel.load(
        spark, model_path, _fit_once(spark, source, model_path, fit_and_save)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.score(stage(batch_df, "changes"))
        predictions = scored.selectExpr(
            "change_id", *KEY_COLUMNS, "price AS asking_price", "predicted_price"
        )
        write_and_reload(predictions, f"{destination}/predictions/batch={batch_id}")

    run(_read_listing_upserts(spark, source), write_batch, destination, every)
    return read_batches(spark, f"{destination}/predictions", _PREDICTIONS_SCHEMA)
