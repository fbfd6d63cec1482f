"""Jobs that predict home prices and explain the predictions."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, pmod, xxhash64

from lotline.functions.columns import all_not_null
from lotline.operators.neighbours import find_nearest_neighbours
from lotline.operators.quantiles import Count, median, summarize
from lotline.operators.split import SEED, TEST, TRAIN, filter_split, split_exact
from lotline.plans.cleaning.cleaner import Cleaner
from lotline.plans.cleaning.fields import read_parsed
from lotline.plans.columns import KEY_COLUMNS, LABEL, PREDICTORS, ROOM_COLUMNS
from lotline.plans.inputs import read_inputs
from lotline.plans.pricing.price_model import STORE_FLAG, PriceModel
from lotline.sources.reports import write_report
from lotline.sources.tables import Source
from lotline.workspace import run_in_parallel, new_folder, stage, write_and_reload


def price_model_holdout(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Train the price model on 80% of the cleaned listings, and score all of them.

    The model is saved with its cleaner as ``price_model``. ``test_report`` has the median absolute
    log error on the holdout set, for both the model and a baseline that predicts the train median.
    """
    destination = destination or new_folder(spark, "price_model_holdout")
    cleaner, cleaned = Cleaner.fit_staged(read_inputs(spark, source))
    split_df = split_exact(cleaned, KEY_COLUMNS)
    train_df = filter_split(split_df, TRAIN)
    model, (baseline_price,) = run_in_parallel(
        spark,
        lambda: PriceModel.fit(cleaner, train_df),
        lambda: summarize(train_df, [], price=median(LABEL)).first(),
    )

    def predict_and_report() -> DataFrame:
        columns = (*KEY_COLUMNS, "split", LABEL, "price_imputed", "predicted_price")
        predictions = stage(model.predict(split_df).select(*columns), "predicted")
        test_df = filter_split(predictions, TEST).filter("NOT price_imputed")
        report = _error_report(test_df, lit(baseline_price).cast("double"), []).first()
        write_report(spark, report.asDict(), f"{destination}/test_report")
        return predictions

    steps = (
        predict_and_report,
        lambda: model.save(spark, f"{destination}/price_model"),
    )
    return run_in_parallel(spark, *steps)[0]


def _error_report(
    test_df: DataFrame, constant: Column, group_columns: Sequence[str]
) -> DataFrame:
    errors = test_df.select(
        *group_columns,
        F.abs(log("predicted_price") - log(LABEL)).alias("model"),
        F.abs(log(constant) - log(LABEL)).alias("baseline"),
    )
    medians = {f"{name}_error": median(name) for name in ("model", "baseline")}
    return summarize(errors, group_columns, n_test=Count(), **medians)


def price_cross_validation(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold predictions for homes with a valid price, with folds grouped by ZIP.

    ZIPs are hashed into folds, and each fold is scored by a model trained on the other folds.
    ``fold_report`` has each fold's median absolute log error, for both the model and a baseline
    that predicts the median of the training folds.
    """
    destination = destination or new_folder(spark, "price_cross_validation")
    cleaner, cleaned = Cleaner.fit_staged(read_inputs(spark, source), rule=None)
    fold_expr = (pmod(xxhash64(lit(seed), "zip_code"), lit(n_folds)) + 1).cast("int")
    df = cleaned.filter("NOT price_imputed").withColumn("fold", fold_expr)
    folds = range(1, n_folds + 1)
    baseline_aggs = {
        f"without_{fold}": median(LABEL, f"fold != {fold}") for fold in folds
    }
    baseline_prices = summarize(df, [], **baseline_aggs).first()

    def predict_fold(fold: int) -> DataFrame:
        model = PriceModel.fit(cleaner, df.filter(f"fold != {fold}"))
        baseline_price = lit(baseline_prices[fold - 1]).cast("double").alias("constant")
        predictions = model.predict(df.filter(f"fold = {fold}"))
        columns = (
            *KEY_COLUMNS,
            "zip_code",
            "fold",
            LABEL,
            "predicted_price",
            baseline_price,
        )
        return stage(predictions.select(*columns), "fold")

    fold_predictions = run_in_parallel(
        spark, *(partial(predict_fold, fold) for fold in folds)
    )
    predictions = reduce(DataFrame.union, fold_predictions)
    write_and_reload(
        _error_report(predictions, col("constant"), ["fold"]),
        f"{destination}/fold_report",
    )
    return predictions.drop("constant")


def price_explanations(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each cleaned listing's predicted price into per-predictor dollar contributions.

    ``base_price`` and the ten ``from_<predictor>`` columns sum to ``predicted_price``. Effects are
    multiplicative, so the difference from the base is allocated in proportion to the log effects.
    ``store_premium`` is the value attributed to having a store in the ZIP (0 if there is none),
    and ``store_premium_share`` is that premium as a fraction of the price without a store.
    """
    model, cleaned = PriceModel.fit_all(read_inputs(spark, source))
    hedonic = model.hedonic
    output_exprs = {
        "predicted_price": "exp(log_price)",
        "base_price": "exp(base)",
        **{
            f"from_{name}": f"effects.{name} * dollars_per_effect"
            for name in PREDICTORS
        },
        "store_premium": f"exp(log_price) - exp(log_price - effects.{STORE_FLAG})",
        "store_premium_share": f"expm1(effects.{STORE_FLAG})",
    }
    if hedonic is None:
        df, output_exprs = cleaned, dict.fromkeys(output_exprs, "double(NULL)")
    else:
        dollars_per_effect = "exp(base) * coalesce(try_divide(expm1(log_price - base), log_price - base), 1)"
        df = hedonic.effects(cleaned).withColumn("base", lit(hedonic.base))
        df = df.withColumn("dollars_per_effect", F.expr(dollars_per_effect))
    aliased_exprs = (f"{expr} AS {name}" for name, expr in output_exprs.items())
    return df.selectExpr(*KEY_COLUMNS, "zip_code", STORE_FLAG, *aliased_exprs)


def store_premium_by_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the predicted store premium by store ZIP, to show where stores matter most."""
    near_store_df = price_explanations(spark, source).filter(f"{STORE_FLAG} = 1")
    return near_store_df.groupBy("zip_code").agg(
        count("*").alias("n_listings"),
        avg("predicted_price").alias("mean_predicted_price"),
        avg("store_premium").alias("mean_premium"),
        avg("store_premium_share").alias("premium_share"),
        F.sum("store_premium").alias("total_premium"),
    )


def suspect_prices(
    spark: SparkSession, source: Source, *, factor: float = 3.0
) -> DataFrame:
    """Return asking prices that are more than ``factor`` times above or below the prediction.

    Placeholders such as $1 and mistyped digits pass validation, so cleaning keeps them as labels.
    """
    model, cleaned = PriceModel.fit_all(read_inputs(spark, source))
    price_ratios = model.predict(cleaned).selectExpr(
        *KEY_COLUMNS,
        "price AS asking_price",
        "predicted_price",
        "price / predicted_price AS price_ratio",
    )
    return price_ratios.filter(F.abs(log("price_ratio")) > math.log(factor))


def comparable_homes_price(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Estimate each home's price as the median of its ``k`` nearest comparables by house size.

    Comparables are other homes with a valid price and the same ZIP, bed count and bath count.
    """
    group_columns = ("zip_code", *ROOM_COLUMNS)
    homes = read_parsed(
        spark, source, *KEY_COLUMNS, *group_columns, "house_size", LABEL
    )
    valid_df = homes.filter(all_not_null((*group_columns, "house_size")))
    comparables = find_nearest_neighbours(
        valid_df, group_columns, "listing_id", "house_size", LABEL, k
    ).selectExpr(
        *KEY_COLUMNS,
        "size(neighbours) AS n_comparables",
        "get(neighbours, 0).key AS nearest_listing_id",
        "sort_array(neighbours.value) AS prices",
    )
    median_low, median_high = (
        f"get(prices, int((n_comparables - {offset}) / 2))" for offset in (1, 0)
    )
    return comparables.withColumn(
        "estimated_price", F.expr(f"{median_low} / 2 + {median_high} / 2")
    ).drop("prices")
