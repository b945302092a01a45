"""Data-quality profiles of the bronze tables: column profiles, key estimates, sampled bad share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.functions.text import trimmed_key
from dimloom.operators import quality as Q
from dimloom.plans.silver import classify
from dimloom.sources.tables import read_bronze, read_table


def column_profile(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every delivered column.

    Columns are unpivoted to (column, value) pairs and counted per value with
    map-side combining, so one shuffle serves every column and a frequent value
    collapses before it.  Columns of an empty table have a row of zeros."""
    melted, columns = [], []
    for t in tables:
        b = read_table(spark, data_dir, t.name)
        cols = [c for c in b.columns if not Q.is_system_column(c)]
        columns += [F.struct(F.lit(t.name).alias("table_name"), F.lit(c).alias("column_name")) for c in cols]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols
        ]))
        melted.append(b.select(F.lit(t.name).alias("table_name"), pairs.alias("p")).select(
            "table_name", "p.column_name", "p.value"))
    pairs = reduce(DataFrame.unionByName, melted)
    per_value = pairs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    every = spark.range(1).select(F.explode(F.array(*columns)).alias("c")).select(
        "c.*", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return per_value.unionByName(every).groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(F.trim("value") == "", F.col("n"))), F.lit(0)).cast("long").alias("blank_count"),
        F.count("value").alias("distinct_values"),
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS,
                         rsd: float = 0.01) -> DataFrame:
    """Exact rows and an HyperLogLog++ estimate of distinct trimmed keys per table."""
    frames = []
    for t in tables:
        b = read_table(spark, data_dir, t.name)
        key = t.keys[0].lower()
        frames.append(b.agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(trimmed_key(F.col(key)), rsd).alias("approx_keys"),
        ).select(F.lit(t.name).alias("table_name"), "rows", "approx_keys"))
    return reduce(DataFrame.unionByName, frames)


def sampled_bad_share(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS,
                      fraction: float = 0.01, whole_below: int = 100_000, seed: int | None = None) -> DataFrame:
    """Share of bad rows estimated from a Bernoulli sample; small tables are taken whole.

    An empty table has no share (null)."""
    frames = []
    for t in tables:
        b = read_bronze(spark, data_dir, t.name)
        n = b.count()
        sample = b if n < whole_below else b.sample(withReplacement=False, fraction=fraction, seed=seed)
        c = classify(sample, t)
        frames.append(c.prepared.agg(
            F.count(F.lit(1)).alias("sampled_rows"),
            F.avg(F.when(F.col(Q.VALID), 0.0).otherwise(1.0)).alias("estimated_bad_share"),
        ).select(F.lit(t.name).alias("table_name"), "sampled_rows", "estimated_bad_share"))
    return reduce(DataFrame.unionByName, frames)
