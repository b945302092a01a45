"""The scheduled daily run: landing folders to bronze, then silver and the quarantine.

One ``RunContext`` stamps the same run id and time on every row of every table.
Bronze tables are written first and read back, which cuts the lineage (a lost
executor recomputes from the stored bronze files, not from the landing text) and
gives every bronze row a stable identity for the duplicate split.  Each table is
replaced in full, so a rerun after a stop rebuilds the same contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.plans import landing as PL
from dimloom.plans import silver as PS
from dimloom.session import cut_lineage
from dimloom.sources import landing as L
from dimloom.sources.tables import with_scan_row_id


def refresh(landing: DataFrame, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS, run: S.RunContext | None = None,
            bronze_db: str = PL.BRONZE_DB, silver_db: str = PS.SILVER_DB) -> DataFrame:
    """Run the daily load over ``landing`` and return row counts per table."""
    run = run or S.RunContext.create()
    folders = [t.folder for t in tables]
    spark = landing.sparkSession
    layouts = L.header_layouts(L.with_delimiter(L.loadable_files(landing, folders)))
    explicit = [t for t in tables if t.delimiter]
    if explicit:
        layouts = [x for x in layouts if x[0] not in {t.folder for t in explicit}]
        for t in explicit:
            files = L.with_delimiter(L.loadable_files(landing.filter(F.col("folder") == t.folder), folders),
                                     override=t.delimiter)
            layouts += L.header_layouts(files)

    def load(t: S.TableSpec) -> PS.Classified:
        stored = PL.write_bronze(L.parse_folder(landing, t, run, folders, layouts=layouts), t, bronze_db)
        return PS.classify(with_scan_row_id(stored), t)

    # The tables are independent: their jobs are submitted together and share the
    # cluster.  Each table's survivors (one row per key) are ranked once and stored
    # under the checkpoint folder; the silver write and the quarantine both read them.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        parts = list(pool.map(load, tables))
        list(pool.map(lambda c: c.keep_survivors(), parts))
        silvers = list(pool.map(lambda c: PS.write_silver(c, run, silver_db), parts))
    quarantine = PS.write_quarantine(parts, run, silver_db)
    counts = []
    for c, silver in zip(parts, silvers):
        counts.append(c.prepared.groupBy(F.lit(c.table.name).alias("table_name")).agg(
            F.count(F.lit(1)).alias("bronze_rows")).join(
            silver.groupBy(F.lit(c.table.name).alias("table_name")).agg(F.count(F.lit(1)).alias("silver_rows")),
            "table_name", "full"))
    q = quarantine.groupBy(F.col("_source_bronze_table").alias("table_name")).agg(
        F.count(F.when(F.col("_quarantine_type") == S.BAD_RECORD, 1)).alias("bad_rows"),
        F.count(F.when(F.col("_quarantine_type") == S.DUPLICATE, 1)).alias("duplicate_rows"),
    )
    names = spark.createDataFrame([(t.name,) for t in tables], "table_name string")
    out = names.join(reduce(DataFrame.unionByName, counts), "table_name", "left").join(q, "table_name", "left")
    # The figures are those of this run, so they are counted before it ends.
    return cut_lineage(out.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("bronze_rows", "silver_rows", "bad_rows", "duplicate_rows")],
    ))


def daily_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every configured landing folder, build silver and the quarantine, report counts."""
    return refresh(PL.read_landing(spark, data_dir))
