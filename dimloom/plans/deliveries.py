"""What each delivery and each run brought: new and changed rows, resolved rejects, figures over time.

All three reports reduce the rows before they compare them: to one row per distinct record,
key or run with its first load date.  A record that is sent again every day, or a key that
holds a large share of all rows, is then one row per file or day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.operators import quality as Q
from dimloom.plans.silver import SILVER_DB, classify_from
from dimloom.session import cut_lineage
from dimloom.sources.tables import materialize, read_table

HISTORY_TABLE = "refresh_history"


def _key(table: S.TableSpec) -> Column:
    """The row's business key as text; null where a part of it is null or ''."""
    parts = [F.when(F.col(f"`{k}`").cast("string") != "", F.col(f"`{k}`").cast("string")) for k in table.keys]
    return parts[0] if len(parts) == 1 else F.when(reduce(Column.__and__, (p.isNotNull() for p in parts)), F.to_json(F.struct(*parts)))


def delivery_change_detection(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS) -> DataFrame:
    """Per delivered file: how many of its records are new, changed, or the same as on an earlier day.

    A record is unchanged if an earlier load date has one equal in every column, changed if
    an earlier one has its key, and else new."""
    frames = []
    for t in tables:
        rows = Q.trim_strings(Q.standardize_columns(read_table(spark, data_dir, t.name)))
        # JSON leaves nulls out and keeps '', so the digest tells them apart.
        content = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in Q.data_columns(rows)])), 256)
        counted = rows.groupBy(content.alias("content"), _key(t).alias("key"), F.col("_load_date").alias("load_date"), F.col("_source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("n"))
        same = counted.groupBy("content").agg(F.min("load_date").alias("first_same"))
        known = counted.filter("key is not null").groupBy("key").agg(F.min("load_date").alias("first_known"))
        unchanged = F.col("first_same") < F.col("load_date")
        changed = ~unchanged & F.coalesce(F.col("first_known") < F.col("load_date"), F.lit(False))

        def total(which: Column) -> Column:
            return F.sum(F.when(which, F.col("n")).otherwise(0))

        frames.append(counted.join(same, "content").join(known, "key", "left")
                      .groupBy(F.lit(t.name).alias("table_name"), "load_date", "source_file")
                      .agg(F.sum("n").alias("row_count"), total(~unchanged & ~changed).alias("new_rows"), total(changed).alias("changed_rows"), total(unchanged).alias("unchanged_rows")))
    return reduce(DataFrame.unionByName, frames)


def quarantine_resolution(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS) -> DataFrame:
    """Keys with incomplete records, and whether a complete one was delivered.

    ``open``: never; ``covered``: on or before the day of the first incomplete one;
    ``resolved``: later.  Incomplete records without a key are one open row per table."""
    frames = []
    for t in tables:
        c = classify_from(spark, data_dir, t)
        bad = c.invalid.groupBy(_key(t).alias("key_value")).agg(
            F.count(F.lit(1)).alias("bad_rows"), F.min("_load_date").alias("first_bad_date"), F.max("_load_date").alias("last_bad_date"))
        complete = c.valid.groupBy(_key(t).alias("key_value")).agg(F.min("_load_date").alias("valid_date"))
        status = F.when(F.col("valid_date").isNull(), "open").when(F.col("valid_date") <= F.col("first_bad_date"), "covered").otherwise("resolved")
        frames.append(bad.join(complete, "key_value", "left").select(
            F.lit(t.name).alias("table_name"), "key_value", "bad_rows", "first_bad_date", "last_bad_date", "valid_date", status.alias("status")))
    return reduce(DataFrame.unionByName, frames)


def refresh_figures(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS) -> DataFrame:
    """Per run and table: the rows it brought, and how many rows of each kind there were after it.

    Each key counts from the first run that delivered it complete, so no run is recounted."""
    parts = [classify_from(spark, data_dir, t) for t in tables]
    run = F.col("_pipeline_run_id").alias("run_id")
    per_run = cut_lineage(reduce(DataFrame.unionByName, [
        c.prepared.groupBy(F.lit(c.table.name).alias("table_name"), run).agg(
            F.min("_load_date").alias("day"), F.count(F.lit(1)).alias("new_rows"), F.count(F.when(~F.col(Q.VALID), 1)).alias("new_bad")) for c in parts]))
    runs = per_run.groupBy("run_id").agg(F.min("day").alias("load_date"))
    first = reduce(DataFrame.unionByName, [
        c.valid.select(_key(c.table).alias("key"), run).distinct().join(runs, "run_id")
        .groupBy("key").agg(F.min(F.struct("load_date", "run_id")).alias("first"))
        .groupBy(F.lit(c.table.name).alias("table_name"), F.col("first.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("new_keys")) for c in parts])
    names = F.explode(F.array(*[F.lit(t.name) for t in tables])).alias("table_name")
    so_far = Window.partitionBy("table_name").orderBy("load_date", "run_id")
    every = runs.select("run_id", "load_date", names).join(per_run.drop("day"), ["run_id", "table_name"], "left").join(first, ["run_id", "table_name"], "left").fillna(0)
    return every.select(
        "run_id", "table_name", "load_date", "new_rows", F.sum("new_rows").over(so_far).alias("bronze_rows"),
        F.sum("new_keys").over(so_far).alias("silver_rows"), F.sum("new_bad").over(so_far).alias("bad_rows"),
    ).withColumn("duplicate_rows", F.col("bronze_rows") - F.col("silver_rows") - F.col("bad_rows"))


def silver_refresh_history(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS, database: str = SILVER_DB) -> DataFrame:
    """Add the figures of all delivered runs to the stored history and return them.

    The history keeps runs that are no longer among the delivered rows; a run that is, has
    its former figures replaced."""
    figures = cut_lineage(refresh_figures(spark, data_dir, tables))
    name = f"{database}.{HISTORY_TABLE}"
    history = figures
    if spark.catalog.tableExists(name):
        history = spark.table(name).join(figures.select("run_id").distinct(), "run_id", "left_anti").select(*figures.columns).unionByName(figures)
    materialize(history, HISTORY_TABLE, database, comment="Rows of every dimension table after each run", properties={"quality": "silver", "layer": "silver"})
    return figures
