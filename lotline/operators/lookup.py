"""Join large DataFrames with potentially skewed keys to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, xxhash64
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from lotline import settings
from lotline.functions.columns import all_not_null, quoted
from lotline.workspace import checkpoint

# A key outside the 10,000 most frequent has under 1/10,000 of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000
_MAX_SHARDS = 10_000


class Lookup:
    """A lookup table that is checkpointed and sized once, then joined to any number of DataFrames.

    It is broadcast if its estimated size is within ``spark.lotline.broadcastBytes``. Larger tables
    use a shuffle join, with each hot key salted across tasks in proportion to its row count.

    Null keys never match unless ``match_nulls`` is set. A table without join keys must have at most
    one row, which is added as literal columns.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
    ):
        observation = Observation()
        observed_df = lookup_df.observe(
            observation,
            count("*").alias("rows"),
            F.sum(_estimate_row_bytes(lookup_df)).alias("bytes"),
        )
        self.table = checkpoint(observed_df)
        self.keys = list(keys)
        self.match_nulls = match_nulls
        metrics = observation.get
        self.n_rows: int = metrics["rows"]
        self.is_small: bool = (metrics["bytes"] or 0) <= settings.broadcast_bytes(
            lookup_df.sparkSession
        )
        if not self.keys and self.n_rows > 1:
            raise ValueError("A lookup table without keys can have only one row.")

    def attach(
        self, df: DataFrame, how: str = "left", *, skewed: bool = True
    ) -> DataFrame:
        """Join ``df`` to the lookup table with a ``left``, ``inner``, ``semi`` or ``anti`` join.

        Pass ``skewed=False`` to skip counting keys when there are no hot keys. Keys cannot be
        counted on a streaming DataFrame, so join each micro-batch instead if it may be skewed.
        """
        if not self.keys:
            return self._attach_constants(df)
        if self.is_small:
            return self._broadcast_join(df, how)
        if not skewed or df.isStreaming:
            return self._join(df, self.table, self.keys, how)
        return self._salted_join(df, how)

    def _attach_constants(self, df: DataFrame) -> DataFrame:
        row = self.table.first()
        constants = {
            field.name: lit(row and row[field.name]).cast(field.dataType)
            for field in self.table.schema
        }
        return df.withColumns(constants)

    def _join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: list[str],
        how: str,
        by_hash: bool = False,
    ) -> DataFrame:
        key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
        equality_op = "<=>" if self.match_nulls or by_hash else "="
        conditions = [f"{quoted(key)} {equality_op} {key_aliases[key]}" for key in keys]
        if by_hash:
            left_keys = ", ".join(map(quoted, keys))
            right_keys = ", ".join(key_aliases.values())
            # Wrapped in least(), the comparisons reject hash collisions without becoming join keys.
            all_match = f"least(true, {', '.join(conditions)})"
            conditions = [f"xxhash64({left_keys}) = xxhash64({right_keys})", all_match]
        if not self.match_nulls:
            lookup_df = lookup_df.filter(all_not_null(keys))
        joined_df = df.join(
            lookup_df.withColumnsRenamed(key_aliases),
            expr(" AND ".join(conditions)),
            how,
        )
        return joined_df.drop(*key_aliases.values())

    def _broadcast_join(self, df: DataFrame, how: str) -> DataFrame:
        """Broadcast join the table, hashing the keys to a single integer where applicable.

        Spark probes a table about four times faster with one integer key than with any other key.
        """
        left_types, right_types = (
            [side.schema[key].dataType for key in self.keys]
            for side in (df, self.table)
        )
        is_integer_key = (
            len(left_types) == 1
            and isinstance(left_types[0], IntegralType)
            and not self.match_nulls
        )
        by_hash = left_types == right_types and not is_integer_key
        return self._join(df, broadcast(self.table), self.keys, how, by_hash)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        rows_per_shard = settings.group_rows(df.sparkSession)
        typed_keys = (
            col(key).try_cast(self.table.schema[key].dataType) for key in self.keys
        )
        key_hash = xxhash64(*typed_keys).alias("_key_hash")
        hot_keys_df = checkpoint(
            df.groupBy(key_hash)
            .count()
            .filter(f"count > {rows_per_shard}")
            .orderBy(desc("count"))
            .limit(_MAX_SALTED_KEYS)
            .selectExpr(
                "_key_hash",
                f"least(ceil(count / {rows_per_shard}), {_MAX_SHARDS}) AS _shards",
            )
        )

        def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
            sharded_df = input_df.select("*", key_hash).join(
                broadcast(hot_keys_df), "_key_hash", "left"
            )
            return sharded_df.select(
                *map(quoted, input_df.columns), expr(salt_sql).alias("_salt")
            )

        # Salt by input partition ID: it separates identical rows and, unlike a random number,
        # is stable across task retries.
        salted_df = add_salt(df, "pmod(spark_partition_id(), coalesce(_shards, 1))")
        replicated_df = add_salt(
            self.table, "explode(sequence(0, coalesce(_shards, 1) - 1))"
        )
        return self._join(salted_df, replicated_df, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    fixed_bytes = 8 * (len(df.columns) + 2)
    variable_size_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    return expr(" + ".join([f"{fixed_bytes}L", *variable_size_exprs]))


class KeySet:
    """The distinct non-null values of a column, used to flag rows by key membership."""

    def __init__(self, members_df: DataFrame, member_key: str, key: str):
        keys_df = members_df.select(col(member_key).alias(key)).filter(
            all_not_null([key])
        )
        self._lookup = Lookup(keys_df.distinct().selectExpr("*", "1 AS _member"), [key])

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``: 1 if the row's key is in the set, else 0. Preserves the row count."""
        flagged_df = self._lookup.attach(df).withColumn(
            output_col, expr("coalesce(_member, 0)")
        )
        return flagged_df.drop("_member")
