"""Each step of the daily load as a query of its own over the given tables.

The jobs chain these steps; running one alone shows what it does to real rows,
which is how a data team checks a rule change before a refresh.  Steps over the
landing area read ``landing_files``; steps over bronze read the bronze tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.functions.casts import cast_date_iso, cast_int
from dimloom.functions.names import bronze_column_name
from dimloom.operators import quality as Q
from dimloom.operators.combine import union_lenient, union_strict
from dimloom.plans import landing as PL
from dimloom.plans import silver as PS
from dimloom.plans import trips as PT
from dimloom.sources import landing as L
from dimloom.sources.tables import materialize, read_table, table_scan as scan_by_name


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of every loadable file, split into fields with the file's delimiter.

    One row per record: path, folder, delimiter, record number, the raw header names
    and the field texts, position by position, before any column matching."""
    files = L.with_delimiter(L.loadable_files(PL.read_landing(spark, data_dir)))
    width = 1
    for _, delim, line in L.header_layouts(files):
        width = max(width, len(L.parse_header_line(line, delim)))
    recs = L.with_text(files).withColumn("_h", L.header_names(width))
    recs = recs.withColumn("header", L.struct_to_array("_h", width))
    rows = L.data_records(recs, ["path", "folder", "delimiter", "header"])
    rows = rows.withColumn("_f", L.parse_fields(F.col("_record"), F.col("delimiter"), width))
    return rows.select("path", "folder", "delimiter", F.col("_record_no").alias("record_no"), "header",
                       L.struct_to_array("_f", width).alias("fields"))


def lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six lineage columns stamped on each record of every configured folder."""
    landing = PL.read_landing(spark, data_dir)
    run = S.RunContext.create()
    layouts = L.header_layouts(L.with_delimiter(L.loadable_files(landing)))
    frames = [L.parse_folder(landing, t, run, S.CONFIGURED_FOLDERS, layouts=layouts).select(*S.LINEAGE_COLUMNS)
              for t in S.DEFAULT_SPECS]
    return reduce(DataFrame.unionByName, frames)


def union_strict_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """The material files parsed one set of header names at a time and combined by column name.

    The union requires every input to carry the same column set, as a bronze table
    built from files with reordered columns must.  Files whose headers only differ in order
    or delimiter are parsed together, so the landing area is read once, however many
    header lines there are."""
    landing = PL.read_landing(spark, data_dir)
    run = S.RunContext.create()
    files = L.with_delimiter(L.loadable_files(landing.filter(F.col("folder") == S.Z_MATERIAL.folder)))
    by_names: dict[frozenset[str], list[tuple[str, str, str]]] = {}
    for layout in L.header_layouts(files):
        names = frozenset(map(bronze_column_name, L.parse_header_line(layout[2], layout[1])))
        by_names.setdefault(names, []).append(layout)
    frames = []
    for layouts in by_names.values():
        chosen = files
        if len(by_names) > 1:
            lines = spark.createDataFrame([x[1:] for x in layouts], "delimiter string, _line string")
            chosen = files.withColumn("_line", L.header_line()).join(F.broadcast(lines), ["delimiter", "_line"], "left_semi")
        frames.append(L.parse_folder(chosen, S.Z_MATERIAL, run, S.CONFIGURED_FOLDERS, layouts=layouts))
    if not frames:
        return L.empty_bronze(spark, S.Z_MATERIAL.bronze_columns)
    return union_strict(frames)


def union_lenient_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five prepared dimensions in one wide table; a column absent from a table is null there."""
    parts = [PS.classify_from(spark, data_dir, t).prepared for t in S.DEFAULT_SPECS]
    keep = [[c for c in p.columns if c not in Q.ROW_ID_COLUMNS] for p in parts]
    frames = [p.select(*[F.col(f"`{c}`") for c in k]) for p, k in zip(parts, keep)]
    order = PS.quarantine_columns(S.DEFAULT_SPECS)[: -len(S.TAG_COLUMNS)] + [Q.MISSING, Q.VALID]
    return union_lenient(frames, order)


def _material(spark: SparkSession, data_dir: str) -> PS.Classified:
    return PS.classify_from(spark, data_dir, S.Z_MATERIAL)


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze material with standardized column names (system columns keep theirs)."""
    return Q.standardize_columns(read_table(spark, data_dir, "z_material"))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze material renamed and with spaces trimmed from every text value."""
    return Q.trim_strings(Q.standardize_columns(read_table(spark, data_dir, "z_material")))


def cast_int_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, month and day text cast to int; null unless a sign and digits."""
    b = read_table(spark, data_dir, "z_date")
    return b.select(F.trim("id_date").alias("ID_DATE"),
                    *[cast_int(F.trim(c)).alias(c.upper()) for c in ("year", "month", "day")])


def cast_date_iso_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date text read as exactly yyyy-MM-dd naming a real day."""
    b = read_table(spark, data_dir, "z_date")
    return b.select(F.trim("id_date").alias("ID_DATE"), cast_date_iso(F.trim("date")).alias("DATE"))


def required_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared material rows whose ID and type are both present."""
    c = _material(spark, data_dir)
    return Q.drop_system_columns(c.valid, keep=S.LINEAGE_COLUMNS)


def required_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared material rows missing an ID or a type, with the failing columns."""
    c = _material(spark, data_dir)
    return Q.drop_system_columns(c.invalid, keep=S.LINEAGE_COLUMNS + (Q.MISSING,))


def dedup_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid material row per ID (the survivor), with its lineage."""
    return Q.drop_system_columns(_material(spark, data_dir).survivors(), keep=S.LINEAGE_COLUMNS)


def dedup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid material rows that are not their ID's survivor."""
    return Q.drop_system_columns(_material(spark, data_dir).duplicates(), keep=S.LINEAGE_COLUMNS)


def drop_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared material rows without any system column."""
    return Q.drop_system_columns(_material(spark, data_dir).prepared)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material survivors with the three silver audit columns."""
    return PS.silver_frame(_material(spark, data_dir), S.RunContext.create())


def tag_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid material rows with the six quarantine tags."""
    c = _material(spark, data_dir)
    tagged = Q.tag_bad_records(c.invalid, S.Z_MATERIAL.name, S.RunContext.create())
    return Q.drop_system_columns(tagged, keep=S.LINEAGE_COLUMNS + S.TAG_COLUMNS)


def tag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate material rows with the six quarantine tags."""
    c = _material(spark, data_dir)
    tagged = Q.tag_duplicates(c.duplicates(), S.Z_MATERIAL.name, S.RunContext.create())
    return Q.drop_system_columns(tagged, keep=S.LINEAGE_COLUMNS + S.TAG_COLUMNS)


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fare per pickup zip (not stored)."""
    return PT.fare_totals(read_table(spark, data_dir, "trips"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest trips by pickup time, the ordered form of a preview."""
    return read_table(spark, data_dir, "trips").orderBy("tpep_pickup_datetime", "tpep_dropoff_datetime",
                                                         "pickup_zip", "dropoff_zip", "fare_amount").limit(5)


def table_scan(spark: SparkSession, data_dir: str, database: str = "landing") -> DataFrame:
    """The bronze material table read by name from a catalog namespace."""
    PT.register_tables(spark, data_dir, database, names=("z_material",))
    return scan_by_name(spark, "z_material", "spark_catalog", database)


def table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze distribution channels stored as a catalog table with comment and properties."""
    return materialize(read_table(spark, data_dir, "z_distch"), "z_distch_copy", "bronze",
                       comment="Copy of the delivered distribution channels",
                       properties={"quality": "bronze", "layer": "bronze", "source": "z_distch"})


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every configured landing folder into its bronze table; report rows and files."""
    landing = PL.read_landing(spark, data_dir)
    run = S.RunContext.create()
    layouts = L.header_layouts(L.with_delimiter(L.loadable_files(landing)))
    counts = []
    for t in S.DEFAULT_SPECS:
        stored = PL.write_bronze(L.parse_folder(landing, t, run, S.CONFIGURED_FOLDERS, layouts=layouts), t)
        counts.append(stored.groupBy(F.lit(t.name).alias("table_name")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_source_file").alias("files")))
    return reduce(DataFrame.unionByName, counts)


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the five silver tables; report their rows."""
    run = S.RunContext.create()
    counts = []
    for t in S.DEFAULT_SPECS:
        stored = PS.write_silver(PS.classify_from(spark, data_dir, t), run)
        counts.append(stored.groupBy(F.lit(t.name).alias("table_name")).agg(F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)
