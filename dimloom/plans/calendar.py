"""Checks of the cleaned calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.plans.silver import classify_from


def _silver_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_from(spark, data_dir, S.Z_DATE).survivors()


def date_dimension_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver calendar rows whose ID, date parts, weekday or day-of-year period disagree with DATE."""
    d = F.col("DATE")

    def ok(c):
        return F.coalesce(c, F.lit(False))

    flags = _silver_dates(spark, data_dir).select(
        "ID_DATE", "DATE",
        ok(F.col("ID_DATE") == F.date_format(d, "yyyyMMdd")).alias("id_matches"),
        ok((F.col("YEAR") == F.year(d)) & (F.col("MONTH") == F.month(d)) & (F.col("DAY") == F.dayofmonth(d)))
        .alias("parts_match"),
        ok(F.col("WEEKDAY") == F.date_format(d, "EEE")).alias("weekday_matches"),
        ok(F.col("FISCAL_PERIOD") == F.concat(F.year(d).cast("string"), F.lit("/"),
                                               F.lpad(F.dayofyear(d).cast("string"), 3, "0")))
        .alias("period_matches"),
    )
    return flags.filter(~(F.col("id_matches") & F.col("parts_match") & F.col("weekday_matches")
                          & F.col("period_matches")))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and last silver calendar date that no silver row has."""
    dates = _silver_dates(spark, data_dir).select(F.col("DATE").alias("missing_date")).filter(
        F.col("missing_date").isNotNull())
    bounds = dates.agg(F.min("missing_date").alias("lo"), F.max("missing_date").alias("hi")).collect()[0]
    schema = "missing_date date"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo = bounds["lo"].toordinal()
    hi = bounds["hi"].toordinal()
    epoch = 719163
    days = spark.range(lo - epoch, hi - epoch + 1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("missing_date"))
    return days.join(dates.distinct(), "missing_date", "left_anti")
