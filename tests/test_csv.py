"""Tests for reading and writing CSV. The malformed files and edge-case strings are synthetic."""

import csv
import gzip
import itertools
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from lotline import filesystem
from lotline.errors import InputError
from lotline.plans.files import exports, imports
from lotline.sources.csv_files import read_written_csv, write_csv
from lotline.sources.csv_tables import CsvTable, read_csv
from lotline.sources.deliveries import split_file_contents, split_records, typed_records
from lotline.sources.tables import InputFiles, read_table
from lotline.workspace import small_table
from tests import tables
from tests.support import assert_same_rows, configured, query_statement_rows

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "2000"}


def write_and_read(spark, rows, schema, output_dir, single_file=False):
    df = small_table(spark, rows, schema)
    write_csv(df, str(output_dir), single_file=single_file)
    return read_written_csv(spark, str(output_dir), df.schema).collect()


@given(
    st.lists(st.text('a ,"\\\r\n#\t\0\ufeffé🏡', min_size=1, max_size=6), min_size=100)
)
def test_arbitrary_text_round_trips(spark, tmp_path, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    assert_same_rows(
        write_and_read(spark, rows, "a string, n int, z string", tmp_path), rows
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_short_special_character_sequences_round_trip(spark, tmp_path, single_file):
    sequences = itertools.product(["", *'a ,"\\\r\n#\0\ufeff'], repeat=4)
    rows = [(text, text) for text in {"".join(chars) for chars in sequences} if text]
    assert_same_rows(
        write_and_read(spark, rows, "a string, z string", tmp_path, single_file), rows
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_numeric_precision_and_long_text(
    spark, tmp_path, single_file
):
    long_text = 'a "long" line\n' * 50_000
    rows = [
        (2**63 - 1, 0.1 + 0.2, long_text),
        (-1, 5e-324, "NA"),
        (0, math.nan, ""),
        (None,) * 3,
    ]
    actual = write_and_read(
        spark, rows, "n bigint, x double, text string", tmp_path, single_file
    )
    assert set(map(tuple, actual)) == {rows[0], rows[1], (0, None, None), rows[3]}


@pytest.mark.parametrize("single_file", [False, True])
def test_write_adds_header_to_each_file_and_overwrites_output(
    spark, tmp_path, single_file
):
    df = spark.range(0, 40, numPartitions=4).withColumn("text", lit('a "b", c\\'))
    for _ in range(2):
        write_csv(df, str(tmp_path), single_file=single_file)
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in tmp_path.glob("*.csv")
    ]
    assert [lines[0] for lines in files] == [["id", "text"]] * (1 if single_file else 4)
    assert [line[1] for lines in files for line in lines[1:]] == ['a "b", c\\'] * 40


def test_vectors_are_one_column_in_parquet_and_ten_in_csv(spark, awkward, tmp_path):
    exports.vector_sink(spark, awkward, str(tmp_path))
    assert (
        dict(spark.read.parquet(f"{tmp_path}/features_parquet").dtypes)["features"]
        == "vector"
    )
    assert len(spark.read.csv(f"{tmp_path}/features_csv", header=True).columns) == 12


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "plain [1].csv").write_bytes(b"zip,name,zip\n00601,NA,9\n")
    (tmp_path / "marked.csv").write_bytes(
        '\ufeffname,zip\r\n"two\nlines ""é""",602.0\r\n'.encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\nzip\n603\n\n60x\n"))
    (tmp_path / "nothing.csv").write_bytes(b"")
    df = read_csv(
        spark, str(tmp_path), {"zip": "bigint", "name": "string"}, multi_line=True
    )
    expected = [(601, None), (602, 'two\nlines "é"'), (603, None), (None, None)]
    assert_same_rows(df.collect(), expected)


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "zip,sq.ft,price,blank\n00601,1,900,\nNA,1.5e3,$900,NULL\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert df.collect() == [(601, 1.0, "900", None), (None, 1500.0, "$900", None)]


def test_large_file_is_read_in_multiple_partitions_and_numbered_in_order(
    spark, tmp_path
):
    for name, values in (("a.csv", range(3000)), ("b.csv", range(3000, 3010))):
        (tmp_path / name).write_text("n\n" + "".join(f"{value}\n" for value in values))
    with configured(spark, SMALL_SPLITS):
        table = CsvTable.open(spark, str(tmp_path))
        assert table.lines.rdd.getNumPartitions() > 5
        numbered_rows = table.read({"n": "string"}).collect()
    assert_same_rows(numbered_rows, [(str(value), value) for value in range(3010)])


@pytest.mark.parametrize("multi_line", [False, True])
def test_malformed_records_raise_or_are_quarantined(spark, tmp_path, multi_line):
    malformed = {10: '10,"stray', 500: "500", 700: "700,x,extra", 2000: '2000,"stray'}
    lines = [malformed.get(index, f"{index},x") for index in range(3000)]
    lines[20] = '20,"quoted"'
    (tmp_path / "a.csv").write_text("\n".join(["n,text", *lines]))
    with configured(spark, SMALL_SPLITS):
        table = CsvTable.open(spark, f"{tmp_path}/a.csv", multi_line=multi_line)
        assert multi_line or table.lines.rdd.getNumPartitions() > 5
        with pytest.raises(InputError, match="4 malformed records.*unclosed_quote"):
            table.read({"n": "bigint"})
        actual = table.read({"n": "bigint"}, f"{tmp_path}/aside").collect()
    assert_same_rows(
        actual, [(index, index) for index in range(3000) if index not in malformed]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside")
    assert dict(quarantine_df["record_number", "line"].collect()) == malformed


def test_multi_line_read_preserves_embedded_newlines(spark, tmp_path):
    sequences = itertools.product(["", *'a,"\r\n'], repeat=4)
    rows = [(text, text) for text in {"".join(chars) for chars in sequences} if text]
    write_csv(small_table(spark, rows, "a string, z string"), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), multi_line=True).collect(), rows)


@pytest.mark.parametrize("can_join", [True, False])
def test_single_file_write_with_and_without_concatenation(
    spark, tmp_path, monkeypatch, can_join
):
    assert filesystem.can_concatenate(spark, str(tmp_path))
    monkeypatch.setattr(filesystem, "can_concatenate", lambda *_: can_join)
    write_csv(spark.range(0, 1000, numPartitions=7), str(tmp_path), single_file=True)
    marker, file = sorted(path for path in tmp_path.iterdir() if path.suffix != ".crc")
    header, *lines = file.read_text().splitlines()
    assert (marker.name, header, sorted(map(int, lines))) == (
        "_SUCCESS",
        "id",
        list(range(1000)),
    )


def test_each_file_in_delivery_directory_is_parsed_separately(spark, tmp_path):
    source = tables.write_deliveries(tmp_path, tables.NESTED_DELIVERIES)
    records = imports.csv_scan(spark, source).collect()
    assert sorted(row.listing_id for row in records) == [1, 2, 3, 4, 5]
    assert len({row.file_id for row in records}) == 5
    price_types = (
        imports.csv_infer_types(spark, source).filter("column_name = 'price'").collect()
    )
    assert sorted(row.inferred_type for row in price_types) == ["integer", "string"]


def test_parquet_read_casts_columns_and_numbers_rows(spark, tmp_path):
    rows = [(601.0, 3, 2.5e7), (601.5, None, None)]
    schema = "zip_code float, bed int, price double"
    small_table(spark, rows, schema).write.parquet(f"{tmp_path}/listings.parquet")
    columns = ["listing_id", "zip_code", "bed", "price"]
    df = read_table(
        spark, InputFiles(str(tmp_path), number_rows=True), "listings", columns
    )
    assert_same_rows(df.collect(), [(0, 601, 3.0, "2.5E7"), (1, None, None, None)])


@pytest.mark.parametrize(
    "job", [imports.csv_scan, imports.csv_quarantine, imports.csv_infer_types]
)
def test_directory_input_matches_table_input(
    spark, awkward, awkward_folder, either_plan, job
):
    files_df = spark.read.parquet(f"{awkward}/listing_files.parquet")
    ids_by_hash = dict(files_df.select(xxhash64("file_name"), "file_id").collect())
    with configured(spark, SMALL_SPLITS):
        actual = [
            (ids_by_hash[key], *rest)
            for key, *rest in job(spark, awkward_folder).collect()
        ]
    assert_same_rows(
        actual, [row.values() for row in query_statement_rows(awkward, job.__name__)]
    )


def test_parses_valid_records_and_quarantines_malformed_records(spark, tmp_path):
    lines = [
        '\ufeff"zip_code",price,status,price,listing_id,bed',
        '00601,"$1,000",sold,ignored, 7 ,3+',
        "",
        '601.0,"NA",x,,9007199254740993,2.5',
        "601.5, NA ,x,,,1e0",
        '601,"cut off, sorry',
        "601,1",
        "601,1,x,,1,1,extra",
    ]
    file = {"file_id": 1, "file_name": "a.csv", "content": "\r\n".join(lines)}
    source = tables.write_source(tmp_path / "source", listing_files=[file])
    records_df = imports.csv_scan(spark, source)
    assert records_df.select(
        "listing_id", "price", "bed", "zip_code", "bath"
    ).collect() == [
        (7, "$1,000", None, 601, None),
        (2**53 + 1, None, 2.5, 601, None),
        (None, " NA ", 1.0, None, None),
    ]
    for _ in range(2):
        imports.csv_quarantine(spark, source, str(tmp_path))
    reasons = ["unclosed_quote", "field_count", "field_count"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line", "reason"
    )
    assert_same_rows(quarantine_df.collect(), zip(lines[5:], reasons, strict=True))


def test_large_delivery_is_fully_parsed_across_partitions(spark):
    large_csv = "n\n" + "".join(f"{number:099}\n" for number in range(20_000))
    files_df = small_table(
        spark, [(1, large_csv), (2, "n\n7")], "file_id bigint, content string"
    )
    records_df = typed_records(
        split_records(split_file_contents(files_df)), {"n": "bigint"}
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = records_df.select(
            "file_id", "n", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in actual) == [
        *((1, n) for n in range(20_000)),
        (2, 7),
    ]
    assert len({row.task for row in actual if row.file_id == 1}) > 1
