"""The sample trips: copies, previews, fare totals and fare models."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.sources.tables import materialize, read_table, table_scan

SAMPLES_DB = "samples"
TRIP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
                "pickup_zip", "dropoff_zip")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips without fully repeated rows (a hash aggregate, combined map-side)."""
    return _trips(spark, data_dir).dropDuplicates()


def sample_trips_copy(spark: SparkSession, data_dir: str, database: str = SAMPLES_DB) -> DataFrame:
    """Store every trip, repeats kept, as table ``sample_trips``."""
    return materialize(_trips(spark, data_dir), "sample_trips", database,
                       comment="Sample taxi trips, copied in full on each run")


def fare_totals(trips: DataFrame) -> DataFrame:
    """Total fare per pickup zip; a null zip is its own group, null fares are ignored."""
    return trips.groupBy("pickup_zip").agg(F.sum("fare_amount").alias("total_fare"))


def zone_fare_totals(spark: SparkSession, data_dir: str, database: str = SAMPLES_DB) -> DataFrame:
    """Store the total fare per pickup zip as table ``sample_zones``."""
    return materialize(fare_totals(_trips(spark, data_dir)), "sample_zones", database,
                       comment="Total fare per pickup zip over the sample trips")


def register_tables(spark: SparkSession, data_dir: str, database: str, names=("trips",)) -> None:
    """Expose Parquet tables of ``data_dir`` as catalog tables of ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{n}`")
        spark.catalog.createTable(f"{database}.{n}", path=f"{data_dir.rstrip('/')}/{n}.parquet", source="parquet")


def preview(spark: SparkSession, catalog: str | None, schema: str | None, name: str = "trips", n: int = 5) -> DataFrame:
    """Up to ``n`` rows of table ``name`` in the namespace given by catalog and schema."""
    return table_scan(spark, name, catalog, schema).limit(n)


def console_preview(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog",
                    schema: str = SAMPLES_DB) -> DataFrame:
    """Five trips read by name from the given namespace, after exposing the trips table there."""
    register_tables(spark, data_dir, schema)
    return preview(spark, catalog, schema)


def main(argv=None) -> None:
    """Console entry point: ``--catalog C --schema S`` shows five trips of ``C.S.trips``."""
    parser = argparse.ArgumentParser(description="Show five sample trips of a catalog namespace")
    parser.add_argument("--catalog", required=True)
    parser.add_argument("--schema", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    preview(spark, args.catalog, args.schema).show(5)


def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per pickup zip: trips, and approximate median and 90th-percentile fare (GK sketches)."""
    t = _trips(spark, data_dir).filter(F.col("pickup_zip").isNotNull() & F.col("fare_amount").isNotNull())
    return t.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", 0.5, accuracy).alias("median_fare"),
        F.percentile_approx("fare_amount", 0.9, accuracy).alias("p90_fare"),
    )
