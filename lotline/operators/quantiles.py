"""Grouped aggregation with exact medians and quantiles, for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task. ``summarize`` does that
only for tables of at most ``spark.lotline.groupRows`` rows, checked by reading up to that limit.
Larger tables use ``select_ranks``, which never collects a group's rows into a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when

from lotline import settings
from lotline.functions.columns import all_not_null, quoted
from lotline.operators.selection import Rank, select_ranks

# Twice the accuracy required for the documented rank error of n / 10,000.
_SKETCH_ACCURACY = 20_000
# A single task merges each group's sketches, so cap the number of tasks that produce them.
_SKETCH_TASKS = 10_000


@dataclass(frozen=True)
class Quantile:
    """A quantile of a column's finite values, over rows matching the SQL predicate ``where``.

    An exact quantile is linearly interpolated at position ``fraction * (n - 1)``. An approximate
    quantile takes a single pass and returns an observed value within n / 10,000 ranks.
    """

    column: str
    fraction: float
    where: str = "true"
    exact: bool = True


@dataclass(frozen=True)
class OrderStatistic:
    """The finite value at position ``floor(fraction * (n - 1)) + shift``; null if out of range."""

    column: str
    fraction: float
    shift: int = 0
    where: str = "true"


@dataclass(frozen=True)
class Count:
    """The number of finite values in a column, or the group's row count if no column is given.

    Unlike ``F.count``, it adds no pass on large groups when combined with a quantile of the same
    column.
    """

    column: str | None = None
    where: str = "true"


Aggregation = Column | Quantile | OrderStatistic | Count


def median(column: str, where: str = "true", *, exact: bool = True) -> Quantile:
    """Build a median aggregation for ``summarize``. Exact medians average the two middle values."""
    return Quantile(column, 0.5, where, exact)


def summarize(
    df: DataFrame, by: Sequence[str], /, **aggregations: Aggregation
) -> DataFrame:
    """Aggregate like ``df.groupBy(*by).agg(...)``, with support for quantiles and order statistics.

    >>> summarize(homes, ["state"], mean=F.avg("price"), sold=median("price", "is_sold = 1"))

    On a large table, exact statistics take two passes and any ordinary aggregates add a third,
    so ``df`` must be deterministic.
    """
    return _summarize_groups(df, df, by, aggregations)


def summarize_with_overall(
    df: DataFrame, by: Sequence[str], /, **aggregations: Aggregation
) -> DataFrame:
    """Run ``summarize`` per group and overall in the same passes; see ``with_overall_group``."""
    return _summarize_groups(df, with_overall_group(df, by), by, aggregations)


def _summarize_groups(
    source: DataFrame,
    df: DataFrame,
    by: Sequence[str],
    aggregations: Mapping[str, Aggregation],
) -> DataFrame:
    """Aggregate ``df`` by group. The row count of ``source`` is an upper bound on group size."""
    plan = _AggregationPlan()
    output_exprs = [
        f"{plan.formula(agg)} AS {quoted(name)}" for name, agg in aggregations.items()
    ]
    values = df.selectExpr(
        "*", *(f"{sql} AS {name}" for sql, name in plan.series.items())
    )
    if plan.sketched:
        values = values.coalesce(_SKETCH_TASKS)
    limit = settings.group_rows(df.sparkSession)
    is_large = plan.ranks and source.select().offset(limit).take(1)
    groups = (_select_across_tasks if is_large else _sort_in_tasks)(values, by, plan)
    return groups.selectExpr(*map(quoted, by), *output_exprs)


def with_overall_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a grand-total group with null keys, so one aggregation gives group and overall results.

    A row with a null key belongs to the overall group only.
    """
    if not by:
        return df
    levels = when(all_not_null(by), expr("array(true, false)")).otherwise(
        expr("array(false)")
    )
    keys = {key: expr(f"if(_own_group, {quoted(key)}, NULL)") for key in by}
    return (
        df.withColumn("_own_group", explode(levels))
        .withColumns(keys)
        .drop("_own_group")
    )


class _AggregationPlan:
    """The intermediate results to compute per group.

    Aggregations with the same column and filter share one input column, called a *series*.
    """

    def __init__(self):
        self.series: dict[str, str] = {}
        self.ranks: dict[Rank, str] = {}
        self.sketched: dict[str, list[float]] = {}
        self.plain: list[Column] = []

    def formula(self, aggregation: Aggregation) -> str:
        """Register an aggregation and return its SQL expression over the intermediate columns."""
        if isinstance(aggregation, Column):
            name = f"_plain{len(self.plain)}"
            self.plain.append(aggregation.alias(name))
            return name
        if aggregation.column is None:
            return "_group_rows"

        as_double = f"double({quoted(aggregation.column)})"
        sql = f"if(({aggregation.where}) AND abs({as_double}) < double('inf'), {as_double}, NULL)"
        series = self.series.setdefault(sql, f"_series{len(self.series)}")
        if isinstance(aggregation, Count):
            return f"coalesce({series}_count, 0)"
        if isinstance(aggregation, OrderStatistic):
            return self._value_at(Rank(series, aggregation.fraction, aggregation.shift))
        if not aggregation.exact:
            self.sketched.setdefault(series, []).append(aggregation.fraction)
            return f"{series}_sketch[{len(self.sketched[series]) - 1}]"

        low, high = (
            self._value_at(Rank(series, aggregation.fraction, shift))
            for shift in (0, 1)
        )
        weight = f"({aggregation.fraction}D * ({series}_count - 1) % 1)"
        interpolated = f"{low} * (1 - {weight}) + {high} * {weight}"
        return f"if({weight} = 0 OR {low} = {high}, {low}, {interpolated})"

    def _value_at(self, rank: Rank) -> str:
        return self.ranks.setdefault(rank, f"_rank{len(self.ranks)}")

    def ranked_series(self) -> list[str]:
        """Return the series that require exact rank selection."""
        return list(dict.fromkeys(rank.column for rank in self.ranks))

    def aggregates(self) -> list[Column]:
        """Return the aggregates Spark can compute in bounded memory regardless of group size."""
        agg_exprs = [
            f"count({series}) AS {series}_count"
            for series in self.series.values()
            if series not in self.ranked_series()
        ]
        for series, fractions in self.sketched.items():
            fractions_sql = ", ".join(f"{fraction}D" for fraction in fractions)
            sketch = f"percentile_approx({series}, array({fractions_sql}), {_SKETCH_ACCURACY})"
            agg_exprs.append(f"{sketch} AS {series}_sketch")
        return [*self.plain, *map(expr, agg_exprs)]


def _sort_in_tasks(
    values: DataFrame, by: Sequence[str], needs: _AggregationPlan
) -> DataFrame:
    """Compute the plan's intermediate columns for a small table in a single aggregation."""
    agg_exprs = ["count(*) AS _group_rows"]
    for series in needs.ranked_series():
        agg_exprs.append(f"count({series}) AS {series}_count")
        agg_exprs.append(f"sort_array(collect_list({series})) AS {series}")
    rank_exprs = (
        f"get({series}, int(floor({fraction}D * ({series}_count - 1))) + {shift}) AS {name}"
        for (series, fraction, shift), name in needs.ranks.items()
    )
    groups = values.groupBy(*by).agg(*map(expr, agg_exprs), *needs.aggregates())
    return groups.selectExpr("*", *rank_exprs).drop(*needs.ranked_series())


def _select_across_tasks(
    values: DataFrame, by: Sequence[str], needs: _AggregationPlan
) -> DataFrame:
    """Compute the plan's intermediate columns by distributed selection, for groups of any size."""
    # A series' non-null and null counts add up to the group's row count, avoiding an extra pass.
    first_series = needs.ranked_series()[0]
    with_null_marker = values.withColumn(
        "_gaps", expr(f"if({first_series} IS NULL, 0D, NULL)")
    )
    selected = select_ranks(
        with_null_marker, by, {**needs.ranks, Rank("_gaps", 0.0, 0): "_first_gap"}
    )
    groups = selected.selectExpr(
        "*", f"coalesce({first_series}_count + _gaps_count, 0) AS _group_rows"
    )
    if not (aggregates := needs.aggregates()):
        return groups
    combined = groups.unionByName(
        values.groupBy(*by).agg(*aggregates), allowMissingColumns=True
    )
    # Each side of the union populates different columns, so take the non-null value per group.
    merge_exprs = (
        f"any_value({name}, true) AS {name}" for name in combined.drop(*by).columns
    )
    return combined.groupBy(*by).agg(*map(expr, merge_exprs))
