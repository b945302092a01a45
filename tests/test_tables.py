"""Replacing a stored table leaves those who read its former rows undisturbed."""

import pytest

from dimloom.plans import refresh, silver
from dimloom.sources.tables import materialize


def test_former_rows_stay_readable(spark):
    first = materialize(spark.range(3).toDF("x"), "replaced", "steps", comment="it's a \\ test", properties={"a'b": "c"})
    by_name = spark.table("steps.replaced")
    second = materialize(spark.range(5).toDF("x"), "replaced", "steps")
    third = materialize(spark.createDataFrame([("a", 1)], "y string, `odd name` int"), "replaced", "steps")
    assert (first.count(), by_name.count(), second.count(), third.count()) == (3, 3, 5, 1)
    assert spark.table("steps.replaced").columns == ["y", "odd name"]


def test_a_table_can_be_built_from_its_own_rows(spark):
    materialize(spark.range(3).toDF("x"), "grown", "steps")
    grown = materialize(spark.table("steps.grown").union(spark.range(2).toDF("x")), "grown", "steps")
    assert grown.count() == spark.table("steps.grown").count() == 5


def test_a_managed_table_is_refused(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS steps")
    spark.range(1).write.mode("overwrite").saveAsTable("steps.owned")
    with pytest.raises(ValueError, match="managed"):
        materialize(spark.range(2), "owned", "steps")
    assert spark.table("steps.owned").count() == 1


def test_refresh_figures_outlive_the_next_run(spark, sf0001):
    figures = refresh.daily_dimension_refresh(spark, sf0001)
    calendar = spark.table("silver.z_date")
    silver.silver_date(spark, sf0001)
    assert {r.table_name: r.silver_rows for r in figures.collect()}["z_date"] == calendar.count()
