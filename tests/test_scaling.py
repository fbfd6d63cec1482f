"""Test scalers and feature vectors."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import SparseVector

from lotline.operators.scaling import (
    RobustColumnScaler,
    RobustColumnScalerModel,
    StandardColumnScaler,
    StandardColumnScalerModel,
)
from lotline.operators.vectors import build_assembler, unpack_vector, vector_elements
from lotline.plans.features import scaling
from lotline.workspace import small_table
from tests.support import assert_same_rows, query_statement_rows

SCHEMA = "varied double, constant double, absent double, other int"
COLUMNS = ["varied", "constant", "absent"]


@pytest.fixture
def train(spark):
    rows = [
        (value, 0.1, None, 9)
        for value in (1.0, 2.0, 3.0, 4.0, None, math.nan, math.inf)
    ]
    return small_table(spark, rows, SCHEMA).repartition(3)


@pytest.fixture
def later(spark):
    return small_table(spark, [(10.0, 2.1, 1.0, 9), (None, math.nan, None, 9)], SCHEMA)


def test_robust_scaler_interpolates_and_handles_zero_iqr(spark, train, later):
    model = RobustColumnScaler(COLUMNS).fit(train)
    assert model.summary(spark).collect() == [
        ("varied", 4, 1.75, 2.5, 3.25, 1.5),
        ("constant", 7, 0.1, 0.1, 0.1, 1.0),
        ("absent", 0, None, None, None, None),
    ]
    assert_same_rows(
        model.transform(later).collect(), [(5.0, 2.0, None, 9), (None, None, None, 9)]
    )


def test_standard_scaler_does_not_centre_and_preserves_missing_values(
    spark, train, later
):
    model = StandardColumnScaler(COLUMNS).fit(train)
    stddev = math.sqrt(5 / 3)
    assert [row.deviation for row in model.summary(spark).collect()] == [
        pytest.approx(stddev),
        0.0,
        0.0,
    ]
    expected = [(10 / stddev, 0.0, 0.0, 9), (None, None, None, 9)]
    assert_same_rows(model.transform(later).collect(), expected)


@pytest.mark.parametrize(
    ("values", "deviation"),
    [
        ([1e200, 1000.0, 2000.0], 1e200 / math.sqrt(3)),
        ([1e-200, 2e-200, 3e-200], 1e-200),
    ],
)
def test_stddev_avoids_overflow_and_underflow(spark, values, deviation):
    df = small_table(spark, zip(values), "size double")
    summary = StandardColumnScaler(["size"]).fit(df).summary(spark).first()
    assert math.isclose(summary.deviation, deviation)


def test_standard_scaler_matches_mllib_on_complete_rows(spark):
    df = spark.range(50).selectExpr("sin(id) AS a", "double(id * id) AS b")
    mllib = Pipeline(
        stages=[build_assembler(["a", "b"], "raw"), StandardScaler(inputCol="raw")]
    )
    expected = [
        row[-1].toArray().tolist() for row in mllib.fit(df).transform(df).collect()
    ]
    assert_same_rows(
        StandardColumnScaler(["a", "b"]).fit(df).transform(df).collect(), expected
    )


def test_scalers_save_and_load_inside_a_pipeline(train, later, tmp_path):
    stages = [
        RobustColumnScaler(["varied"], exact=False),
        StandardColumnScaler(["constant"]),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    model = Pipeline.load(f"{tmp_path}/unfitted").fit(train)
    model.save(f"{tmp_path}/fitted")
    scaled = PipelineModel.load(f"{tmp_path}/fitted").transform(later)
    assert scaled.first() == (4.0, 0.0, 1.0, 9)


@pytest.mark.parametrize(
    ("job", "model_class"),
    [
        (scaling.robust_fit, RobustColumnScalerModel),
        (scaling.standard_fit, StandardColumnScalerModel),
    ],
)
def test_saved_scaler_matches_reported_summary(
    spark, awkward, tmp_path, job, model_class
):
    reported = job(spark, awkward, str(tmp_path)).collect()
    assert model_class.load(f"{tmp_path}/scaler").summary(spark).collect() == reported


def test_sparse_vectors_unpack_all_elements(spark):
    names = [f"x{index}" for index in range(10)]
    values = [0.0] * 8 + [None, 1.0]
    df = small_table(spark, [values], ", ".join(f"{name} double" for name in names))
    vectors = (
        build_assembler(names)
        .transform(df)
        .selectExpr("1 AS id", "features", "2 AS label")
    )
    assert isinstance(vectors.first().features, SparseVector)
    assert vectors.select(vector_elements()).first()[0] == values
    assert unpack_vector(vectors, names).first() == (1, *values, 2)


def test_assemble_vector_keeps_rows_or_raises_on_missing_values(spark, awkward):
    actual = scaling.assemble_vector(spark, awkward, on_missing="keep").collect()
    assert_same_rows(
        actual,
        [row.values() for row in query_statement_rows(awkward, "unscaled_vectors")],
    )
    with pytest.raises(Exception, match="Encountered null while assembling"):
        scaling.assemble_vector(spark, awkward, on_missing="error").collect()
