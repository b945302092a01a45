import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimloom.functions import casts as C
from dimloom.functions.names import (NameCollisionError, bronze_column_name, check_unique,
                                     standard_column_name, standard_name_col)


@pytest.mark.parametrize("raw,std", [
    (" Material id ", "MATERIAL_ID"), ("Net-Price (EUR)", "NET_PRICE_EUR"), ("a.b", "A_B"), ("Größe", "GR_SSE"),
    ("__x__", "X"), ("Distribution-Channel Desc", "DISTRIBUTION_CHANNEL_DESC"),
])
def test_standard_column_name(raw, std):
    assert standard_column_name(raw) == std


def test_standard_name_expression_matches_python(spark):
    raws = [" Material id ", "Net-Price (EUR)", "a.b", "Größe", "%", "x  y--z"]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in raws], "r string")
           .select(standard_name_col(F.col("r"))).collect()]
    assert got == [standard_column_name(r) for r in raws]


def test_bronze_and_table_names():
    assert bronze_column_name("Net-Price") == "net_price"
    assert bronze_column_name("Material ID") == "material_id"


def test_collisions_and_empty_names_raise():
    with pytest.raises(NameCollisionError):
        check_unique({"a b": "A_B", "a-b": "A_B"})
    with pytest.raises(NameCollisionError):
        check_unique({"%": ""})


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).collect()[0]["x"]


@pytest.mark.parametrize("text,expected", [
    (" 7 ", None), ("7", 7), ("+7", 7), ("-12", -12), ("1.9", None), ("12-", None), ("2024.0", None),
    ("99999999999", None), ("", None), (None, None),
])
def test_cast_int(spark, text, expected):
    assert _one(spark, C.cast_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.005", Decimal("1.01")), ("-5", Decimal("-5.00")), ("-0.005", Decimal("-0.01")), ("123456789012.5", None),
    ("9999999999.994", Decimal("9999999999.99")), ("9999999999.995", None), ("1e3", Decimal("1000.00")),
    ("12,50", None), ("1,234.50", None), ("n/a", None), ("", None), (None, None), (".5", Decimal("0.50")),
])
def test_cast_decimal(spark, text, expected):
    assert _one(spark, lambda c: C.cast_decimal(c, 12, 2), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("31.12.9999", dt.date(9999, 12, 31)), ("01.02.2024", dt.date(2024, 2, 1)), ("31.02.2024", None),
    ("1.2.2024", None), ("00.00.0000", None), ("2024-01-05", None), ("", None), (None, None),
])
def test_cast_date_dotted(spark, text, expected):
    assert _one(spark, C.cast_date_dotted, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", dt.date(2024, 1, 5)), ("2024-02-30", None), ("2024-01-05 10:00:00", None), ("2024-1-5", None),
    ("05.01.2024", None),
])
def test_cast_date_iso(spark, text, expected):
    assert _one(spark, C.cast_date_iso, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.5", 1.5), ("-2", -2.0), ("1e3", 1000.0), ("12d", None), ("1f", None), ("0x10", None), ("1,5", None),
    ("", None), ("abc", None),
])
def test_cast_generic_double(spark, text, expected):
    assert _one(spark, lambda c: C.cast_generic(c, "double"), text) == expected


def test_cast_rules_replace_in_place_and_skip_absent(spark):
    df = spark.createDataFrame([("2024-01-05", "7", "x")], "DATE string, YEAR string, OTHER string")
    out = C.apply_cast_rules(df, {"DATE": "date", "YEAR": "int", "MISSING": "int", "OTHER": "decimal(5,2)"})
    assert out.columns == ["DATE", "YEAR", "OTHER"]
    assert out.collect()[0] == (dt.date(2024, 1, 5), 7, None)


def test_a_price_with_a_final_line_break_is_not_plain(spark, tmp_path):
    from dimloom.plans.material import price_format_check

    spark.createDataFrame([("12.50",), ("12.50\n",), (" 3 ",)], "net_price string").write.parquet(f"{tmp_path}/z_material.parquet")
    assert {r.price_class: r.rows for r in price_format_check(spark, str(tmp_path)).collect()} == {"plain": 2, "other": 1}
