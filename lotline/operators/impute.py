"""Impute missing values in a numeric column using values learned from donor rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from lotline.functions.columns import all_not_null, quoted
from lotline.functions.numbers import finite
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import Count, median, summarize_with_overall
from lotline.workspace import checkpoint, small_table

_OVERALL_SCHEMA = "fill double, n_donors bigint"


class ImputeStrategy(Enum):
    """How to impute missing values. Group strategies fall back to the median of all donors."""

    GROUP_MEDIAN = "group_median"
    GROUP_FIRST = "group_first"
    GLOBAL_MEDIAN = "global_median"


def first_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate to the first non-null value by ``order_by``, regardless of input row order."""
    # A scalar key allows hash aggregation; a struct forces sort-based aggregation.
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return min_by(column, when(isnotnull(column), sort_key))


class Imputer:
    """Fitted fill values for one column: one per donor group, plus an overall fallback.

    ``fills_df`` has the grouping keys, ``fill`` and ``n_donors``. The overall row has null keys.
    """

    def __init__(self, column: str, fills_df: DataFrame):
        self.column = column
        keys = [name for name in fills_df.columns if name not in ("fill", "n_donors")]
        self._spark = fills_df.sparkSession
        self._groups = (
            Lookup(fills_df.toDF(*keys, "_fill", "_donors"), keys) if keys else None
        )
        overall_df = (
            self._groups.table.filter(~all_not_null(keys)) if keys else fills_df
        )
        self.overall, self.n_donors = overall_df.drop(*keys).first() or (None, 0)

    @classmethod
    def fit(
        cls,
        donors_df: DataFrame,
        column: str,
        group_by: Sequence[str] = (),
        *,
        rule: ImputeStrategy | str = ImputeStrategy.GROUP_MEDIAN,
        order_by: Sequence[str] = (),
        exact: bool = True,
    ) -> Imputer:
        """Fit on the finite values in ``donors_df``; filter it first to impute from a cohort.

        Rows with a null key belong to no group. ``order_by`` determines the first row of each
        group, and ``exact=False`` uses approximate medians from quantile sketches.
        """
        options = {"rule": rule, "order_by": order_by, "exact": exact}
        return cls.fit_together(donors_df, column, group_by, {}, **options)[0]

    @classmethod
    def fit_together(
        cls,
        donors_df: DataFrame,
        column: str,
        group_by: Sequence[str],
        cohorts: Mapping[str, Column],
        *,
        rule: ImputeStrategy | str = ImputeStrategy.GROUP_MEDIAN,
        order_by: Sequence[str] = (),
        exact: bool = True,
    ) -> list[Imputer]:
        """Like ``fit``, but also fit an imputer for each column in ``cohorts`` in the same passes.

        Each cohort column is imputed with its median over the donors that match its condition.
        """
        rule = ImputeStrategy(rule)
        if rule is ImputeStrategy.GROUP_FIRST and not (group_by and order_by):
            raise ValueError("The group_first rule needs both by and order_by.")
        group_by = () if rule is ImputeStrategy.GLOBAL_MEDIAN else group_by
        is_overall = f"{quoted(group_by[0])} IS NULL" if group_by else "true"
        aggregations = {"fill": median(column, exact=exact), "n_donors": Count(column)}
        if rule is ImputeStrategy.GROUP_FIRST:
            aggregations["fill"] = median(column, is_overall, exact=exact)
            aggregations["first"] = first_non_null(column, order_by)
        for name in cohorts:
            aggregations[f"{name}_fill"] = median(name, is_overall, exact=exact)
            aggregations[f"{name}_donors"] = Count(name, is_overall)

        cohort_cols = {
            name: when(is_member, col(name)) for name, is_member in cohorts.items()
        }
        values_df = donors_df.withColumns({column: finite(column), **cohort_cols})
        fills_df = summarize_with_overall(values_df, group_by, **aggregations)
        if rule is ImputeStrategy.GROUP_FIRST:
            fills_df = fills_df.withColumn("fill", coalesce("fill", "first"))
        cohort_imputers = []
        if cohorts:
            fills_df = checkpoint(fills_df)
            overall_row = fills_df.filter(is_overall).first()
            for name in cohorts:
                stats = (
                    (overall_row[f"{name}_fill"], overall_row[f"{name}_donors"])
                    if overall_row
                    else (None,)
                )
                cohort_imputers.append(
                    cls.constant(donors_df.sparkSession, name, *stats)
                )
        return [
            cls(column, fills_df.select(*group_by, "fill", "n_donors")),
            *cohort_imputers,
        ]

    @classmethod
    def constant(
        cls, spark: SparkSession, column: str, value: float | None, n_donors: int = 0
    ) -> Imputer:
        """Create an imputer with a constant fill ``value``. None leaves missing values unfilled."""
        return cls(column, small_table(spark, [(value, n_donors)], _OVERALL_SCHEMA))

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the column, recording provenance in ``<column>_source`` and ``<column>_donors``.

        The source is ``own``, ``group``, ``global``, or ``none`` if the value is still missing.
        """
        if self._groups:
            with_fills_df = self._groups.attach(df)
        else:
            with_fills_df = df.selectExpr(
                "*", "double(NULL) AS _fill", "bigint(NULL) AS _donors"
            )
        candidate_cols = {"_own": finite(self.column), "_overall": lit(self.overall)}
        source_sql = (
            "CASE WHEN _own IS NOT NULL THEN 'own' WHEN _fill IS NOT NULL THEN 'group'"
            " WHEN _overall IS NOT NULL THEN 'global' ELSE 'none' END"
        )
        donor_count_sql = f"CASE WHEN _own IS NULL THEN if(_fill IS NULL, {self.n_donors}L, _donors) END"
        output_cols = {
            self.column: coalesce("_own", "_fill", "_overall"),
            f"{self.column}_source": expr(source_sql),
            f"{self.column}_donors": expr(donor_count_sql),
        }
        temp_cols = ("_own", "_fill", "_overall", "_donors")
        return (
            with_fills_df.withColumns(candidate_cols)
            .withColumns(output_cols)
            .drop(*temp_cols)
        )

    def save(self, path: str) -> None:
        """Save the fill values as a Parquet table, overwriting any existing output."""
        if self._groups:
            fills_df = self._groups.table.toDF(*self._groups.keys, "fill", "n_donors")
        else:
            fills_df = small_table(
                self._spark, [(self.overall, self.n_donors)], _OVERALL_SCHEMA
            )
        fills_df.write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str, column: str) -> Imputer:
        """Load the fill values written by ``save`` as an imputer for ``column``."""
        return cls(column, spark.read.parquet(path))
