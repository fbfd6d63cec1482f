"""Tests for the end-to-end jobs: output files, run reports and input validation."""

import csv
import math
import statistics
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from lotline.errors import InputError
from lotline.plans.cleaning.jobs import clean_csv_files
from lotline.plans.columns import MODEL_COLUMNS, SCALED_COLUMNS, UNSCALED_COLUMNS
from lotline.plans.features.scaling import robust_fit, standard_fit
from lotline.plans.preparation import jobs
from lotline.plans.pricing.linear import price_linear_model
from lotline.plans.quality.validation import validate_inputs
from lotline.sources.reports import read_json
from lotline.sources.tables import InputFiles
from tests import tables
from tests.support import (
    assert_matches_statement,
    assert_near_rank,
    assert_same_rows,
    query_statement_rows,
)

INPUTS = ("listings", "stores", "zip_coords")


def read_csv_rows(directory: Path) -> list[list[float | None]]:
    rows = []
    for path in directory.glob("*.csv"):
        header, *lines = csv.reader(path.read_text().splitlines())
        assert header == list(MODEL_COLUMNS)
        rows += [[float(field) if field else None for field in line] for line in lines]
    return rows


def get_split_rows(result, split: str) -> list[list[float | None]]:
    return [
        [None if row[name] is None else float(row[name]) for name in MODEL_COLUMNS]
        for row in result
        if row.split == split
    ]


def write_as_csv(directory: Path, drop_ids: bool = False) -> str:
    rows = tables.make_edge_case_tables()
    for name in INPUTS:
        table = tables.arrow_table(name, rows[name])
        if drop_ids and name == "listings":
            table = table.drop_columns("listing_id")
        pyarrow.csv.write_csv(table, directory / f"{name}.csv")
    return str(directory)


def test_flat_output_matches_result_and_is_overwritten_on_rerun(
    spark, awkward, tmp_path
):
    (tmp_path / "training_processed").mkdir()
    (tmp_path / "training_processed" / "left_by_a_stopped_run.csv").write_text(
        "bed\n1\n"
    )
    jobs.prepare_flat(spark, awkward, str(tmp_path), seed=7)
    result = jobs.prepare_flat(spark, awkward, str(tmp_path)).collect()
    assert_same_rows(
        read_csv_rows(tmp_path / "training_processed"), get_split_rows(result, "train")
    )
    assert_same_rows(
        read_csv_rows(tmp_path / "test_processed"), get_split_rows(result, "test")
    )
    (counts,) = query_statement_rows(awkward, "run_counts")
    names = ("n_loaded", "n_sold", "n_kept", "n_train", "n_test")
    assert read_json(spark, f"{tmp_path}/run_report") == {
        name: counts[name] for name in names
    }


def test_vector_output_contains_features_then_price(spark, awkward, tmp_path):
    result = jobs.prepare_vector(spark, awkward, str(tmp_path)).collect()
    for subdir, split in (("training_vectors", "train"), ("test_vectors", "test")):
        output_df = spark.read.parquet(f"{tmp_path}/{subdir}")
        assert output_df.dtypes == [("features", "vector"), ("price", "double")]
        rows = [
            [*vector.toArray().tolist(), price] for vector, price in output_df.collect()
        ]
        rows_with_nulls = [
            [None if math.isnan(value) else value for value in row] for row in rows
        ]
        assert_same_rows(rows_with_nulls, get_split_rows(result, split))


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_group_first_uses_observed_medians_and_writes_single_files(
    spark, request, tmp_path, name
):
    source = request.getfixturevalue(name)
    result = jobs.prepare_vector_group_first(spark, source, str(tmp_path)).collect()
    for subdir, split in (
        ("training_imputed_csv", "train"),
        ("test_imputed_csv", "test"),
    ):
        assert len(list((tmp_path / subdir).glob("*.csv"))) == 1
        assert_same_rows(
            read_csv_rows(tmp_path / subdir), get_split_rows(result, split)
        )

    expected, imputed, located = (
        {row["listing_id"]: row for row in query_statement_rows(source, statement)}
        for statement in ("prepare_vector", "impute_group_first", "located_listings")
    )
    columns = [
        column for column in result[0].asDict() if column not in ("acre_lot", "price")
    ]
    assert_same_rows(
        map(itemgetter(*columns), result), map(itemgetter(*columns), expected.values())
    )

    fallback_ids = {
        key for key, row in imputed.items() if row["price_source"] == "global"
    }
    assert all(
        r.price == imputed[r[0]]["price"] for r in result if r[0] not in fallback_ids
    )
    (fallback,) = {row.price for row in result if row.listing_id in fallback_ids}
    assert_near_rank(
        fallback, [row["price"] for row in located.values() if row["price"]], 0.5
    )

    raw_lots = [(row, located[row.listing_id]["acre_lot"]) for row in result]
    stddev = next(lot / row.acre_lot for row, lot in raw_lots if lot)
    (imputed_lot,) = {row.acre_lot * stddev for row, lot in raw_lots if lot is None}
    observed_lots = [lot for row, lot in raw_lots if lot is not None and row.is_sold]
    assert_near_rank(float(f"{imputed_lot:.9g}"), observed_lots, 0.5)
    assert statistics.stdev(
        r.acre_lot for r in result if r.split == "train"
    ) == pytest.approx(1)


def test_prepare_from_csv_deliveries_matches_equivalent_table(
    spark, awkward, tmp_path, either_plan
):
    result = jobs.prepare_flat_from_csv(spark, awkward, str(tmp_path)).collect()
    records = query_statement_rows(awkward, "csv_scan")
    numbered_records = [
        {**record, "listing_id": index} for index, record in enumerate(records)
    ]
    inputs = tables.make_edge_case_tables() | {"listings": numbered_records}
    cleaned = query_statement_rows(
        tables.write_source(tmp_path / "table", **inputs), "clean_listings"
    )

    def invert_scaling(column: str) -> list[float | None]:
        """Linearly map a scaled result column back to the range of the cleaned column."""
        scaled = np.array([row[column] for row in result], dtype=float)
        raw = np.array([row[column] for row in cleaned], dtype=float)
        train_values = scaled[[row.split == "train" for row in result]]
        q25, q50, q75 = np.nanquantile(train_values, [0.25, 0.5, 0.75])
        assert q50 == pytest.approx(0) and (q25 == q75 or q75 - q25 == pytest.approx(1))
        bounds = [[np.nanmin(values), np.nanmax(values)] for values in (scaled, raw)]
        return [
            None if math.isnan(x) else f"{x + 1e-7:.5f}"
            for x in np.interp(scaled, *bounds)
        ]

    passthrough_columns = (*UNSCALED_COLUMNS, "price")
    actual = [
        (
            row.file_id,
            row.listing_id,
            *values,
            *(row[column] for column in passthrough_columns),
        )
        for row, *values in zip(
            result, *map(invert_scaling, SCALED_COLUMNS), strict=True
        )
    ]
    expected = [
        (
            *(records[row["listing_id"]][key] for key in ("file_id", "listing_id")),
            *(
                None if row[column] is None else f"{row[column] + 1e-7:.5f}"
                for column in SCALED_COLUMNS
            ),
            *(row[column] for column in passthrough_columns),
        )
        for row in cleaned
    ]
    assert_same_rows(actual, expected)

    report = read_json(spark, f"{tmp_path}/run_report")
    assert report["n_loaded"] == len(records)
    assert (
        report["n_test"]
        == len(read_csv_rows(tmp_path / "test_processed"))
        == -(-len(cleaned) // 5)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert report["n_malformed"] == quarantine_df.count()
    assert_matches_statement(quarantine_df, awkward, "csv_quarantine")


def test_no_leakage_job_isolates_changes_to_test_rows(spark, awkward, tmp_path):
    before = jobs.prepare_flat_no_leakage(spark, awkward).collect()
    modified_ids = {
        row.listing_id for row in before if row.split == "test" and row.listing_id % 2
    }
    rows = tables.make_edge_case_tables()
    for listing in rows["listings"]:
        if listing["listing_id"] in modified_ids:
            listing.update(price="99000000", acre_lot=5000.0)
    after = jobs.prepare_flat_no_leakage(
        spark, tables.write_source(tmp_path, **rows)
    ).collect()
    assert {row.listing_id for row in set(after) - set(before)} == modified_ids


def test_csv_inputs_match_equivalent_table_inputs(spark, tmp_path):
    result_df = jobs.prepare_flat(spark, write_as_csv(tmp_path), multi_line=True)
    rows = tables.make_edge_case_tables()
    for listing in rows["listings"]:
        listing["prev_sold_date"] = listing["prev_sold_date"] or None
    table_source = tables.write_source(tmp_path / "tables", **rows)
    assert_matches_statement(result_df, table_source, "prepare_flat")


def test_number_rows_generates_missing_listing_ids(spark, awkward, tmp_path):
    source = InputFiles(write_as_csv(tmp_path, drop_ids=True), multi_line=True)
    with pytest.raises(InputError, match="listing_id"):
        jobs.prepare_flat(spark, source)
    result = jobs.prepare_flat(
        spark, source, number_rows=True, test_fraction=0.5
    ).collect()
    ids = [
        listing["listing_id"] for listing in tables.make_edge_case_tables()["listings"]
    ]
    expected = [
        (row["listing_id"], row["price"])
        for row in query_statement_rows(awkward, "clean_listings")
    ]
    assert_same_rows([(ids[row.listing_id], row.price) for row in result], expected)
    assert len(get_split_rows(result, "test")) == math.ceil(len(result) / 2)


@pytest.fixture
def users_files(tmp_path) -> dict[str, str]:
    """Write synthetic inputs with custom paths, no IDs, US dates and a malformed last part file."""
    header = "price,bed,bath,acre_lot,zip_code,house_size,prev_sold_date\n"
    duplicate_line = "50,3,1,3,602,30, 12/31/0001\n"
    contents = {
        "raw/homes/1.csv": header
        + '"$1,000",2,1,1,00601,10,07/04/2019\n3000,2,1,9,999,10,\n',
        "raw/homes/2.csv": header
        + "NA,2,1,,601.0,20,2019-07-04\n"
        + duplicate_line * 2,
        "raw/homes/3.csv": header + '"5,2,1,1,601,10,\n',
        "raw/chain-locations.csv": "name,zip\nMain St,601\n",
        "geo/us.txt": "zip,lat,lng\n00601,18,-66\n00602,19,-67\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    names = ("raw/homes", "raw/chain-locations.csv", "geo/us.txt")
    return {
        table: f"{tmp_path}/{name}" for table, name in zip(INPUTS, names, strict=True)
    }


def test_malformed_record_fails_job_before_writing(spark, users_files, tmp_path):
    with pytest.raises(InputError, match="1 malformed records"):
        jobs.prepare_flat(
            spark, InputFiles(paths=users_files, number_rows=True), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_all_job_types_accept_raw_user_files(spark, users_files, tmp_path):
    options = {"date_format": "MM/dd/yyyy", "quarantine": f"{tmp_path}/aside"}
    cleaned_df = clean_csv_files(
        spark, *users_files.values(), f"{tmp_path}/clean", **options
    )
    columns = (
        "record_number",
        "acre_lot",
        "is_near_store",
        "is_sold",
        "year_sold",
        "month_sold",
    )
    assert sorted(cleaned_df.select(*columns, "price").collect()) == [
        (0, 1.0, 1, 1, 2019, 7, 1000.0),
        (2, 3.0, 1, 1, 0, 0, 2000.0),
        (3, 3.0, 0, 1, 1, 12, 50.0),
        (4, 3.0, 0, 1, 1, 12, 50.0),
    ]
    source = InputFiles(paths=users_files, number_rows=True, **options)
    failed_checks_df = validate_inputs(spark, source).filter("n_failed > 0")
    assert failed_checks_df.collect() == [("listing_zip_unknown", 5, 1, False)]
    assert robust_fit(spark, source).filter("feature = 'house_size'").first().q50 == 25
    assert (
        standard_fit(spark, source).filter("feature = 'acre_lot'").first().deviation
        == 1
    )
    assert price_linear_model(spark, source).first().n_rows == 3
    prepared_df = jobs.prepare_flat(spark, source, f"{tmp_path}/out")
    assert dict(prepared_df["listing_id", "year_sold"].collect()) == {
        0: 2019,
        2: 0,
        3: 1,
        4: 1,
    }
    report = read_json(spark, f"{tmp_path}/out/run_report")
    assert (report["n_loaded"], report["n_malformed"]) == (5, 1)


@pytest.mark.parametrize(
    "job", [jobs.prepare_flat, jobs.prepare_vector, validate_inputs]
)
def test_all_missing_inputs_and_columns_are_reported_in_one_error(spark, tmp_path, job):
    listings = tables.arrow_table("listings", []).drop_columns(["bath", "remarks"])
    pq.write_table(listings, tmp_path / "listings.parquet")
    (tmp_path / "zip_coords.csv").write_text("zip,lat\n601,18.25\n")
    with pytest.raises(
        InputError, match="'listings' lacks.*: bath. .*'stores' is missing.*: lng"
    ):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("job", [jobs.prepare_flat, jobs.prepare_flat_from_csv])
def test_duplicate_zip_fails_job_before_writing(spark, tmp_path, job):
    rows = tables.make_edge_case_tables()
    rows["zip_coords"].append({"zip": 601, "lat": 1.0, "lng": 1.0})
    with pytest.raises(InputError, match="repeats a ZIP, for example 601"):
        job(spark, tables.write_source(tmp_path / "source", **rows), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_only_duplicate_key_checks_are_blocking(spark, tmp_path):
    rows = tables.make_edge_case_tables()
    rows["zip_coords"] += [{"zip": 601}, {"zip": None}]
    rows["listings"] += [rows["listings"][0], {"listing_id": None}]
    source = tables.write_source(tmp_path, **rows)
    report_df = validate_inputs(spark, source)
    blocking_checks = dict(
        report_df.filter("blocks_run").select("check_name", "n_failed").collect()
    )
    assert blocking_checks == {"listing_id_repeated": 3, "coords_zip_repeated": 3}
    assert_matches_statement(report_df, source, "validate_inputs")
