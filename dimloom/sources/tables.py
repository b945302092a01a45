"""Reading and writing tables.

``read_table`` reads a Parquet table from a folder of tables.  ``with_row_id``
adds a stable physical row identity taken from the file scan (file path and row
position), which survives executor loss because it is derived from the data, not
from task scheduling.  ``materialize`` replaces a catalog table in full, without disturbing
those who still read its former rows, and sets its comment and properties.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.session import ensure_rdd_checkpoint_dir, warehouse_root


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table named ``name`` in the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def with_scan_row_id(df: DataFrame) -> DataFrame:
    """Append ``_row_file`` and ``_row_index`` to a direct file scan: the file path and
    the row's position in that file.  The identity is unique and repeatable, so a
    recomputed task after an executor loss sees the same ids."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_row_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Append a unique, repeatable row identity to any frame.

    The rows are first checkpointed to the session's checkpoint folder, which fixes
    their partitioning, and then numbered per partition."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    return fixed.select(
        "*",
        F.lit("").alias("_row_file"),
        F.monotonically_increasing_id().alias("_row_index"),
    )


def read_bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A bronze table with its row identity."""
    return with_scan_row_id(read_table(spark, data_dir, name))


def table_scan(spark: SparkSession, name: str, catalog: str | None = None, database: str | None = None) -> DataFrame:
    """Read a catalog table by qualified name, or by bare name in the current namespace."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    if database:
        spark.catalog.setCurrentDatabase(database)
    return spark.table(name)


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_text(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def materialize(
    df: DataFrame,
    name: str,
    database: str = "default",
    comment: str | None = None,
    properties: dict | None = None,
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Replace table ``database.name`` in full with ``df`` and return the stored rows.

    Each replacement is written to a fresh folder below ``location`` (or below
    ``<warehouse>/<database>.db/<name>``); only then is the catalog table pointed at it.
    A reader sees the old rows or the new ones, never a part, and results that read the
    old rows stay readable, as their files are kept.  Folders that no reader needs any
    more are left for the table's owner to remove.  While the columns stay the same the
    table exists throughout.  A managed table of that name is refused, because replacing
    it would delete its files."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_ident(database)}")
    fq = f"{_quote_ident(database)}.{_quote_ident(name)}"
    if spark.catalog.tableExists(fq) and spark.catalog.getTable(fq).tableType == "MANAGED":
        raise ValueError(f"table {database}.{name} is managed by the catalog and is not replaced")
    path = f"{location or f'{warehouse_root(spark)}/{database}.db/{name}'}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    if spark.catalog.tableExists(fq) and spark.table(fq).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {fq} SET LOCATION {_quote_text(path)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {fq}")
        spark.catalog.createTable(fq, path=path, source=fmt, schema=df.schema)
    if comment:
        spark.sql(f"COMMENT ON TABLE {fq} IS {_quote_text(comment)}")
    if properties:
        props = ", ".join(f"{_quote_text(k)}={_quote_text(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {fq} SET TBLPROPERTIES ({props})")
    return spark.read.format(fmt).schema(df.schema).load(path)
