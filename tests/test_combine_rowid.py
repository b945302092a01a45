"""Unions by name and the row identity of frames that are not file scans."""

import pytest
from pyspark.sql import functions as F

from dimloom.operators.combine import union_lenient, union_strict
from dimloom.sources.tables import with_row_id


def test_union_strict_aligns_types_and_refuses_other_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2.5)], "v string, k double")
    out = union_strict([a, b])
    assert dict(out.dtypes)["k"] == "double"
    assert sorted(r.v for r in out.collect()) == ["x", "y"]
    with pytest.raises(ValueError):
        union_strict([a, spark.createDataFrame([(1,)], "k int")])


def test_union_lenient_fills_missing_and_casts_conflicts_to_text(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("2024-01-05",)], "k string")
    out = union_lenient([a, b], ["k", "v"])
    assert out.dtypes == [("k", "string"), ("v", "string")]
    assert sorted((r.k, r.v) for r in out.collect()) == [("1", "x"), ("2024-01-05", None)]


def test_row_id_of_any_frame_is_unique_and_stable(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 7).repartition(5, "g")
    ided = with_row_id(df)
    first = {(r.id, r._row_index) for r in ided.collect()}
    second = {(r.id, r._row_index) for r in ided.collect()}
    assert first == second
    assert len({i for _, i in first}) == 1000


def test_decimals_stay_exact(spark):
    a = spark.sql("SELECT CAST('12345678901234567.89' AS decimal(19,2)) AS v")
    b = spark.sql("SELECT 7L AS v")
    c = spark.sql("SELECT CAST('0.001' AS decimal(4,3)) AS v")
    out = union_strict([a, b, c])
    assert out.schema["v"].dataType.simpleString() == "decimal(22,3)"
    assert sorted(str(r.v) for r in out.collect()) == ["0.001", "12345678901234567.890", "7.000"]
    assert union_strict([a, spark.sql("SELECT 1.5D AS v")]).schema["v"].dataType.simpleString() == "double"
