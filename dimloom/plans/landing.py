"""Reports over the landing area and the bronze ingest.

All of them read the landing DataFrame (one row per landed file, with its text):
which files a load reads or skips, each file's delimiter vote, header names and
their standardized forms, byte-identical re-sends, late arrivals and daily volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.functions.names import NameCollisionError, standard_name_col
from dimloom.sources import landing as L
from dimloom.sources.tables import materialize, read_table

BRONZE_DB = "bronze"
LANDING_TABLE = "landing_files"


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing area stored as a table of files in ``data_dir``."""
    return read_table(spark, data_dir, LANDING_TABLE)


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def landing_manifest(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """The CSV extracts a load reads from each configured folder."""
    return L.manifest(read_landing(spark, data_dir), folders)


def skipped_files(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Every landing file a load does not read, with the reason."""
    return L.skipped_files(read_landing(spark, data_dir), folders)


def delimiter_detect(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Each loadable file's delimiter and the counts of the vote behind it."""
    files = L.with_delimiter(L.loadable_files(read_landing(spark, data_dir), folders))
    return files.select("path", "comma_count", "semicolon_count", "pipe_count", "tab_count", "delimiter")


def _header_width(files: DataFrame) -> int:
    width = 1
    for _, delim, line in L.header_layouts(files):
        width = max(width, len(L.parse_header_line(line, delim)))
    return width


#: Closes each header line before it is parsed, which tells an empty last name from a missing one.
_LINE_END = "\u0001"


def file_headers(landing: DataFrame, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """One row per loadable file: folder, path and its raw header names, empty ones as ''."""
    files = L.with_delimiter(L.loadable_files(landing, folders))
    width = _header_width(files) + 1
    head = F.regexp_replace(F.substring_index(L.strip_bom(F.col("content")), "\n", 1), "\r$", "")
    closed = F.concat(head, F.col("delimiter"), F.lit(_LINE_END))
    parsed = files.select("folder", "path", L.parse_fields(closed, F.col("delimiter"), width).alias("_h"))
    fields = parsed.select("folder", "path", L.struct_to_array("_h", width).alias("_f"))
    end = F.array_position("_f", F.lit(_LINE_END)).cast("int")
    names = F.when(end > 0, F.slice("_f", 1, F.greatest(end - 1, F.lit(0)))).otherwise(F.filter("_f", lambda x: x.isNotNull()))
    return fields.select("folder", "path", F.transform(names, lambda x: F.coalesce(x, F.lit(""))).alias("header"))


def header_standardize(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Raw header names of each folder, their standardized names and how many files use them.

    Fails, naming the raw names, when two raw names of a folder standardize to the
    same name or one standardizes to ''."""
    heads = file_headers(read_landing(spark, data_dir), folders)
    per_file = heads.select("folder", "path", F.explode(F.array_distinct("header")).alias("raw_name"))
    out = (
        per_file.groupBy("folder", "raw_name")
        .agg(F.count(F.lit(1)).alias("file_count"))
        .withColumn("standard_name", standard_name_col(F.col("raw_name")))
        .select("folder", "raw_name", "standard_name", "file_count")
    )
    clashes = (
        out.groupBy("folder", "standard_name")
        .agg(F.array_sort(F.collect_set("raw_name")).alias("raw_names"))
        .filter((F.size("raw_names") > 1) | (F.col("standard_name") == ""))
        .collect()
    )
    if clashes:
        detail = "; ".join(f"{r['folder']}: {r['raw_names']} -> {r['standard_name']!r}" for r in clashes)
        raise NameCollisionError(f"header names collide or vanish when standardized: {detail}")
    return out


def header_consistency(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Distinct sets of header names per folder and how many files carry each."""
    heads = file_headers(read_landing(spark, data_dir), folders)
    return (
        heads.select("folder", F.array_sort(F.array_distinct("header")).alias("header_names"))
        .groupBy("folder", "header_names")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Loadable files whose content equals another loadable file's, character for character.

    Files are grouped by a digest of their content and its length, so only small
    digests are shuffled, never the text."""
    files = L.loadable_files(read_landing(spark, data_dir), folders).select(
        "path", "folder",
        F.sha2(F.col("content"), 256).alias("_digest"),
        F.length("content").alias("_chars"),
    )
    groups = (
        files.groupBy("_digest", "_chars")
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return files.join(groups, ["_digest", "_chars"]).select("path", "folder", "first_path", "copies")


def late_deliveries(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Extracts that arrived a day or more after the date in their file name."""
    files = L.loadable_files(read_landing(spark, data_dir), folders)
    base = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    parts = F.filter(
        F.split(base, "_"),
        lambda p: p.rlike("^[0-9]{8}$") & F.try_to_date(p, "yyyyMMdd").isNotNull(),
    )
    out = files.select(
        "path", "folder",
        F.try_to_date(F.get(parts, 0), "yyyyMMdd").alias("extract_date"),
        utc_date(F.col("modified_at")).alias("arrival_date"),
    ).filter(F.col("extract_date").isNotNull())
    out = out.withColumn("days_late", F.datediff("arrival_date", "extract_date").cast("int"))
    return out.filter(F.col("days_late") >= 1)


def file_volume(landing: DataFrame, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """One row per loadable file: folder, arrival date, bytes and data records."""
    files = L.loadable_files(landing, folders)
    return files.select(
        "folder", "path",
        utc_date(F.col("modified_at")).alias("arrival_date"),
        F.col("size_bytes"),
        L.record_counts(files).alias("records"),
    )


def daily_delivery_volume(spark: SparkSession, data_dir: str, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Files, bytes and records that arrived per folder and day."""
    return (
        file_volume(read_landing(spark, data_dir), folders)
        .groupBy("folder", "arrival_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("long").alias("bytes"),
            F.sum("records").cast("long").alias("records"),
        )
    )


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------

def write_bronze(df: DataFrame, table: S.TableSpec, database: str = BRONZE_DB) -> DataFrame:
    return materialize(
        df,
        table.name,
        database,
        comment=f"Raw {table.name} records as delivered, with lineage",
        properties={"quality": "bronze", "layer": "bronze", "source": table.folder,
                    "project": "daily master-data dimensions"},
    )


def bronze_ingest(spark: SparkSession, data_dir: str, table: S.TableSpec, run: S.RunContext | None = None,
                  database: str = BRONZE_DB) -> DataFrame:
    """Load one landing folder into its bronze table, replaced in full."""
    run = run or S.RunContext.create()
    return write_bronze(L.parse_folder(read_landing(spark, data_dir), table, run), table, database)


def bronze_ingest_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze material table: every record of every loadable material extract."""
    return bronze_ingest(spark, data_dir, S.Z_MATERIAL)


def empty_source(spark: SparkSession, data_dir: str, table: S.TableSpec = S.Z_SALESORG) -> DataFrame:
    """Load a configured folder with no loadable file: an empty bronze table, not an error.

    The empty table carries the declared columns as text, then the lineage."""
    run = S.RunContext.create()
    landing = read_landing(spark, data_dir)
    return write_bronze(L.parse_folder(landing, table, run, folders=[table.folder]), table)
