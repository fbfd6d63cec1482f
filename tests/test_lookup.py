"""Tests that broadcast and salted lookups return the same rows as a plain join."""

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id

from lotline import settings
from lotline.operators.lookup import KeySet, Lookup
from lotline.workspace import small_table
from tests.support import assert_same_rows, configured, physical_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: 50% duplicate rows with key 1, and 10% null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 10 != 1 THEN id % 25 END AS key"
    return spark.range(0, 800, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def table(spark):
    entries = [
        (1, "common"),
        (1, "common again"),
        (3, "rare"),
        (99, "unused"),
        (None, "no key"),
    ]
    return small_table(spark, entries, "key bigint, name string")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(either_plan, rows, table, how):
    joined_df = Lookup(table, ["key"]).attach(rows, how)
    assert_same_rows(joined_df.collect(), rows.join(table, "key", how).collect())


def test_composite_keys_match_by_value_not_hash(spark, either_plan):
    # (1, null) and (null, 1) have the same hash, while 0.0 and -0.0 have different bit patterns.
    schema = "a double, b double"
    df = small_table(spark, [(1.0, None), (None, 1.0), (-0.0, 2.0), (2.0, 0.0)], schema)
    lookup_df = small_table(spark, [(1.0, None), (0.0, 2.0)], schema)
    assert Lookup(lookup_df, ["a", "b"]).attach(df, "semi").collect() == [(0.0, 2.0)]
    null_safe_df = Lookup(lookup_df, ["a", "b"], match_nulls=True).attach(df, "semi")
    assert_same_rows(null_safe_df.collect(), [(1.0, None), (0.0, 2.0)])


def test_int_and_bigint_join_keys_match(either_plan, rows, table):
    int_key_df = table.withColumn("key", col("key").cast("int"))
    assert (
        Lookup(int_key_df, ["key"], match_nulls=True).attach(rows, "semi").count()
        == 496
    )


def test_match_nulls_enables_null_safe_join(either_plan, rows, table):
    joined_df = Lookup(table, ["key"], match_nulls=True).attach(rows)
    assert joined_df.filter("name = 'no key'").count() == 80


def test_broadcast_depends_on_measured_table_size(spark, rows, table):
    large_df = table.withColumn("name", repeat("name", 1000))
    conf = {
        settings.BROADCAST_BYTES: "5000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        assert "SortMergeJoin" not in physical_plan(Lookup(table, ["key"]).attach(rows))
        assert "SortMergeJoin" in physical_plan(Lookup(large_df, ["key"]).attach(rows))


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, large_data_plans, rows, table
):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    with configured(spark, conf):
        df = Lookup(table, ["key"]).attach(rows, "semi")
        sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(sizes) <= sum(sizes) / 4


def test_lookup_without_join_keys_adds_literal_columns(spark, rows):
    single_row_df = small_table(spark, [(2.5,)], "middle double")
    result_df = Lookup(single_row_df, []).attach(rows)
    assert "Join" not in physical_plan(result_df)
    assert result_df.filter("middle = 2.5").count() == 800
    assert (
        Lookup(single_row_df.limit(0), []).attach(rows).filter("middle IS NULL").count()
        == 800
    )
    with pytest.raises(ValueError, match="only one row"):
        Lookup(rows, [])


def test_membership_flag_preserves_row_count_and_does_not_match_nulls(
    either_plan, rows, table
):
    flagged_rows = KeySet(table, "key", "key").flag(rows, "is_member").collect()
    assert len(flagged_rows) == 800
    assert all(row.is_member == int(row.key in (1, 3)) for row in flagged_rows)
