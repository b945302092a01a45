"""Silver tables, the shared quarantine and their reconciliation reports.

Every job here starts from ``classified``: the bronze table renamed, trimmed and
cast, each row marked valid or with the required columns it fails.  Silver is the
survivor of each key among valid rows; the quarantine holds the invalid rows and
the other valid rows.  Both are filters of one classification, so they cannot
disagree, and the counting reports need no join at all: duplicates are the valid
rows minus the distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.operators import quality as Q
from dimloom.operators.combine import union_lenient
from dimloom.session import cut_lineage
from dimloom.sources.tables import materialize, read_bronze

SILVER_DB = "silver"
QUARANTINE_TABLE = "dim_quarantine"
PROJECT = "daily master-data dimensions"


@dataclass
class Classified:
    """A prepared table and the survivors of its valid rows."""

    table: S.TableSpec
    prepared: DataFrame
    _kept: DataFrame | None = None

    @property
    def valid(self) -> DataFrame:
        return self.prepared.filter(F.col(Q.VALID))

    @property
    def invalid(self) -> DataFrame:
        return self.prepared.filter(~F.col(Q.VALID))

    def survivors(self) -> DataFrame:
        if self._kept is None:
            self._kept = Q.survivors(self.valid, self.table)
        return self._kept

    def keep_survivors(self) -> DataFrame:
        """Rank once and store the survivors under the checkpoint folder for later reads."""
        self._kept = cut_lineage(self.survivors())
        return self._kept

    def duplicates(self) -> DataFrame:
        return Q.duplicates(self.valid, self.survivors())

    def with_kept(self) -> DataFrame:
        """All prepared rows with ``_kept`` true for survivors and null otherwise."""
        ids = self.survivors().select(*Q.ROW_ID_COLUMNS).withColumn("_kept", F.lit(True))
        return self.prepared.join(ids, on=list(Q.ROW_ID_COLUMNS), how="left")

    def rejected(self) -> DataFrame:
        """Every row that is not its key's survivor: invalid rows and duplicates.

        One left join of all prepared rows with the survivors' row ids, so the
        bronze table is read once for the rows and once for the ranking."""
        return self.with_kept().filter(F.col("_kept").isNull()).drop("_kept")


def classify(bronze: DataFrame, table: S.TableSpec, on_missing: str = "raise") -> Classified:
    """Prepare a bronze frame that carries a row identity (see ``read_bronze``)."""
    return Classified(table, Q.prepare(bronze, table, on_missing))


def classify_from(spark: SparkSession, data_dir: str, table: S.TableSpec) -> Classified:
    return classify(read_bronze(spark, data_dir, table.name), table)


def silver_frame(c: Classified, run: S.RunContext) -> DataFrame:
    """Survivors with their data columns and the three audit columns."""
    kept = c.survivors()
    data = Q.data_columns(kept)
    return Q.audit_columns(kept.select(*[F.col(f"`{x}`") for x in data]), c.table.name, run)


def quarantine_parts(c: Classified, run: S.RunContext) -> DataFrame:
    """Bad records and duplicates of one table, with lineage and tags."""
    keep = [x for x in c.prepared.columns if not Q.is_system_column(x)] + list(S.LINEAGE_COLUMNS)
    valid = F.col(Q.VALID)
    tagged = c.rejected().withColumns({
        "_quarantine_time": F.lit(run.as_of).cast("timestamp"),
        "_quarantine_type": F.when(valid, F.lit(S.DUPLICATE)).otherwise(F.lit(S.BAD_RECORD)),
        "_quarantine_reason": F.when(valid, F.lit(S.DUPLICATE_REASON)).otherwise(F.lit(S.BAD_RECORD_REASON)),
        "_missing_required_cols_tag": F.when(~valid, F.col(Q.MISSING)),
        "_silver_pipeline_run_id": F.lit(run.run_id),
        "_source_bronze_table": F.lit(c.table.name),
    }).drop(Q.MISSING).withColumnRenamed("_missing_required_cols_tag", Q.MISSING)
    present = set(tagged.columns)
    return tagged.select(*[F.col(f"`{x}`") for x in keep + list(S.TAG_COLUMNS) if x in present])


def quarantine_columns(tables: Sequence[S.TableSpec]) -> list[str]:
    """Data columns of all tables in table order (first occurrence wins), lineage, tags."""
    out: list[str] = []
    for t in tables:
        for c in t.columns:
            if c not in out:
                out.append(c)
    return out + list(S.LINEAGE_COLUMNS) + list(S.TAG_COLUMNS)


def quarantine_frame(parts: Sequence[Classified], run: S.RunContext) -> DataFrame:
    """One wide table holding every table's rejected rows; other tables' columns are null."""
    frames = [quarantine_parts(c, run) for c in parts]
    order = quarantine_columns([c.table for c in parts])
    extra = [x for f in frames for x in f.columns if x not in order]
    return union_lenient(frames, order + sorted(set(extra)))


def empty_quarantine(spark: SparkSession, tables: Sequence[S.TableSpec]) -> DataFrame:
    cols = quarantine_columns(tables)
    schema = ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Jobs that write
# ---------------------------------------------------------------------------

def write_silver(c: Classified, run: S.RunContext, database: str = SILVER_DB) -> DataFrame:
    return materialize(
        silver_frame(c, run),
        c.table.name,
        database,
        comment=f"Clean {c.table.name} dimension: one row per {', '.join(c.table.keys)}",
        properties={"quality": "silver", "layer": "silver", "source": c.table.name, "project": PROJECT},
    )


def write_quarantine(parts: Sequence[Classified], run: S.RunContext, database: str = SILVER_DB) -> DataFrame:
    return materialize(
        quarantine_frame(parts, run),
        QUARANTINE_TABLE,
        database,
        comment="Rows rejected by the silver builds: bad records and duplicates, with lineage",
        properties={"quality": "quarantine", "layer": "silver", "source": "dimensions", "project": PROJECT},
    )


def silver_table(spark: SparkSession, data_dir: str, table: S.TableSpec, run: S.RunContext | None = None,
                 database: str = SILVER_DB) -> DataFrame:
    """Build and store one silver table from the bronze table in ``data_dir``."""
    run = run or S.RunContext.create()
    return write_silver(classify_from(spark, data_dir, table), run, database)


def silver_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean material dimension: one row per material ID with both ID and type present."""
    return silver_table(spark, data_dir, S.Z_MATERIAL)


def silver_distch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean distribution channel dimension: all three columns present, one row per code."""
    return silver_table(spark, data_dir, S.Z_DISTCH)


def silver_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calendar: typed date parts, an ID and a parseable date, one row per date ID."""
    return silver_table(spark, data_dir, S.Z_DATE)


def silver_prfcent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean profit center dimension: one row per profit center code."""
    return silver_table(spark, data_dir, S.Z_PRFCENT)


def silver_prodgrp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product hierarchy dimension: one row per hierarchy code."""
    return silver_table(spark, data_dir, S.Z_PRODGRP)


def quarantine_table(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS,
                     run: S.RunContext | None = None, database: str = SILVER_DB) -> DataFrame:
    """Store the shared quarantine of all tables' rejected rows."""
    run = run or S.RunContext.create()
    parts = [classify_from(spark, data_dir, t) for t in tables]
    if not parts:
        return materialize(empty_quarantine(spark, tables), QUARANTINE_TABLE, database)
    return write_quarantine(parts, run, database)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _key_cols(t: S.TableSpec, df: DataFrame) -> list:
    keys = list(t.keys) or Q.data_columns(df)
    return [F.col(f"`{k}`") for k in keys]


def _table_counts(c: Classified) -> DataFrame:
    """bronze, bad and valid rows, and distinct keys among valid rows, in one row."""
    valid_flag = F.col(Q.VALID)
    name = F.lit(c.table.name).alias("table_name")
    per_key = c.valid.groupBy(*_key_cols(c.table, c.prepared)).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupBy(name).agg(F.count(F.lit(1)).alias("distinct_keys"))
    totals = c.prepared.groupBy(name).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count(F.when(~valid_flag, 1)).alias("bad_rows"),
        F.count(F.when(valid_flag, 1)).alias("valid_rows"),
    )
    return _one_row(c.table.name, totals).join(keys, "table_name", "left").fillna(0, ["distinct_keys"])


def _one_row(table_name: str, agg: DataFrame) -> DataFrame:
    """A grouped count over an empty input has no row; give it one of zeros."""
    zero = agg.sparkSession.createDataFrame([(table_name,)], "table_name string")
    return zero.join(agg, "table_name", "left").fillna(0)


def quarantine_summary(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS) -> DataFrame:
    """Rejected rows per table, rejection type and set of failing required columns."""
    frames = []
    for t in tables:
        c = classify_from(spark, data_dir, t)
        bad = (
            c.invalid.groupBy(F.col(Q.MISSING).alias("missing_required_cols"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t.name).alias("table_name"), F.lit(S.BAD_RECORD).alias("quarantine_type"),
                    "missing_required_cols", "rows")
        )
        counts = _table_counts(c)
        dup = counts.select(
            F.lit(t.name).alias("table_name"), F.lit(S.DUPLICATE).alias("quarantine_type"),
            F.lit(None).cast("string").alias("missing_required_cols"),
            (F.col("valid_rows") - F.col("distinct_keys")).alias("rows"),
        ).filter(F.col("rows") > 0)
        frames += [bad, dup]
    return reduce(DataFrame.unionByName, frames)


def quarantine_by_file(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS) -> DataFrame:
    """Per source file: rows kept, rejected as bad and rejected as duplicates."""
    frames = []
    for t in tables:
        c = classify_from(spark, data_dir, t)
        per_file = c.prepared.groupBy(F.col("_source_file").alias("source_file")).agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count(F.when(~F.col(Q.VALID), 1)).alias("bad_rows"),
            F.count(F.when(F.col(Q.VALID), 1)).alias("valid_rows"),
        )
        kept = c.survivors().groupBy(F.col("_source_file").alias("source_file")).agg(
            F.count(F.lit(1)).alias("kept_rows"))
        frames.append(
            per_file.join(kept, "source_file", "left")
            .select(
                F.lit(t.name).alias("table_name"), "source_file", "bronze_rows",
                F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"), "bad_rows",
                (F.col("valid_rows") - F.coalesce("kept_rows", F.lit(0))).cast("long").alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def silver_reconciliation(spark: SparkSession, data_dir: str, tables: Sequence[S.TableSpec] = S.DEFAULT_SPECS) -> DataFrame:
    """Bronze rows against silver, bad and duplicate rows, and the distinct keys.

    Each row is marked kept (it is its key's survivor), bad or duplicate by one
    join with the survivors; the distinct keys are counted on their own, so
    ``balanced`` checks the survivor choice against an independent count."""
    frames = []
    for t in tables:
        c = classify_from(spark, data_dir, t)
        name = F.lit(t.name).alias("table_name")
        valid = F.col(Q.VALID)
        kept = F.col("_kept").isNotNull()
        status = c.with_kept().groupBy(name).agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count(F.when(kept, 1)).alias("silver_rows"),
            F.count(F.when(~valid, 1)).alias("bad_rows"),
            F.count(F.when(valid & ~kept, 1)).alias("duplicate_rows"),
        )
        keys = c.valid.groupBy(*_key_cols(t, c.prepared)).agg(F.count(F.lit(1)).alias("n")).groupBy(name).agg(
            F.count(F.lit(1)).alias("distinct_keys"))
        frames.append(_one_row(t.name, status).join(keys, "table_name", "left").fillna(0, ["distinct_keys"]))
    out = reduce(DataFrame.unionByName, frames)
    return out.select(
        "table_name", "bronze_rows", "silver_rows", "bad_rows", "duplicate_rows", "distinct_keys",
        ((F.col("bronze_rows") == F.col("silver_rows") + F.col("bad_rows") + F.col("duplicate_rows"))
         & (F.col("silver_rows") == F.col("distinct_keys"))).alias("balanced"),
    )


def silver_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file and load that supplied each silver material's surviving row."""
    c = classify_from(spark, data_dir, S.Z_MATERIAL)
    return c.survivors().select(
        "MATERIAL_ID",
        F.col("_source_file").alias("source_file"),
        F.col("_load_date").alias("load_date"),
        F.col("_ingestion_time").alias("ingestion_time"),
        F.col("_pipeline_run_id").alias("run_id"),
    )
