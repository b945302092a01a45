"""The landing area: which files a load reads, their delimiters, headers and records.

The landing area is a DataFrame with one row per landed file and the columns
``path, folder, file_name, size_bytes, modified_at, content`` (``content`` is the
file's text).  ``landing_from_folder`` builds it from a real folder; a table with
the same columns can be passed directly.

Everything here runs on executors with built-in expressions: the delimiter vote
counts characters in the first 4,096 UTF-8 bytes, records are cut from the text by
one linear, quote-aware pattern, and fields are parsed by Spark's CSV parser
(``from_csv``) with the file's own delimiter.  Only the distinct header lines of a
folder reach the driver, to fix the output schema.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom import spec as S
from dimloom.functions.names import NameCollisionError, bronze_column_name, bronze_name_col, check_unique

# Candidate delimiters in tie-break order: comma, semicolon, pipe, tab.
DELIMITERS = (",", ";", "|", "\t")
SAMPLE_BYTES = 4096
BOM = "﻿"

# One record, where D stands for the file's delimiter: fields up to a line end or the
# end of the text.  A quote opens a quoted field (doubled quotes and line breaks
# allowed inside) only at the start of a field and only if it is closed; anywhere else
# it is an ordinary character, such as an inch mark.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"[^D\r\n]*+|[^D\r\n]++|D)*+)(?:\r\n|\n|\r|$)'

# Skip reasons, in the order they are tested.
UNCONFIGURED = "unconfigured_folder"
NESTED = "nested"
NOT_CSV = "not_csv"
HIDDEN = "hidden_name"
ZERO_BYTES = "zero_bytes"

MANIFEST_COLUMNS = ("folder", "path", "file_name", "size_bytes", "modified_at")


def landing_from_folder(spark: SparkSession, root: str, folders: Sequence[str] | None = None) -> DataFrame:
    """Build the landing DataFrame from a folder holding one subfolder per dimension.

    With ``folders``, only those subfolders are listed and read, so the files of
    other folders are never opened.

    Files are listed recursively (which also turns off partition discovery, so a
    ``key=value`` subfolder cannot hide top-level files); nested files are kept here
    and classified as ``nested`` later.  Content is decoded as UTF-8.  Spark's own
    listing leaves out hidden names (starting with '_' or '.') and zero-length
    files, so those never reach the landing frame and are not reported as skipped;
    they would not be loaded either way."""
    root = root.rstrip("/")
    paths = [f"{root}/{f}" for f in folders] if folders else [root]
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    # Spark may write the scheme with other slashes than the caller.
    place = re.sub("^[a-zA-Z0-9]+:/+", "/", root)
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(place) + "/", "")
    return raw.select(
        F.col("path"),
        F.split(rel, "/").getItem(0).alias("folder"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def _direct_child(path: Column, folder: Column, file_name: Column) -> Column:
    """True when the file sits directly in its dimension folder."""
    marker = F.concat(F.lit("/"), folder, F.lit("/"))
    start = F.position(marker, path)
    rest = F.substring(path, start + F.length(folder) + 2, 1 << 30)
    return (start > 0) & (rest == file_name)


def skip_reason(folders: Sequence[str]) -> Column:
    """The first reason a load would not read a file; null for a loadable file."""
    path, folder, name = F.col("path"), F.col("folder"), F.col("file_name")
    return (
        F.when(~folder.isin(list(folders)), F.lit(UNCONFIGURED))
        .when(~_direct_child(path, folder, name), F.lit(NESTED))
        .when(~F.lower(name).endswith(".csv"), F.lit(NOT_CSV))
        .when(name.startswith("_") | name.startswith("."), F.lit(HIDDEN))
        .when(F.col("size_bytes") <= 0, F.lit(ZERO_BYTES))
    )


def loadable_files(landing: DataFrame, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Landing rows a load reads: configured folder, direct child, .csv in any case,
    no leading '_' or '.', not empty.  All landing columns are kept."""
    return landing.filter(skip_reason(folders).isNull())


def manifest(landing: DataFrame, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """The files a load reads, without their content."""
    return loadable_files(landing, folders).select(*MANIFEST_COLUMNS)


def skipped_files(landing: DataFrame, folders: Sequence[str] = S.CONFIGURED_FOLDERS) -> DataFrame:
    """Every landing file a load does not read, with the first reason that applies."""
    return (
        landing.select("path", "folder", skip_reason(folders).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _count_char(text: Column, ch: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def delimiter_vote(content: Column) -> tuple[list[Column], Column]:
    """Counts of the four candidates in the first 4,096 bytes, and the winner.

    The sample is cut from the UTF-8 bytes and read back one byte per character, so
    a multi-byte character cut at the boundary cannot fail the decode; the four
    candidates are ASCII, so their counts are exact.  The highest count wins, a tie
    goes to the earliest candidate, and no hit at all gives comma."""
    head = F.substring(content, 1, SAMPLE_BYTES)
    sample = F.decode(F.substring(F.encode(head, "UTF-8"), 1, SAMPLE_BYTES), "ISO-8859-1")
    counts = [_count_char(sample, d) for d in DELIMITERS]
    arr = F.array(*counts)
    winner = F.element_at(F.array(*[F.lit(d) for d in DELIMITERS]), F.array_position(arr, F.array_max(arr)).cast("int"))
    return counts, winner


def with_delimiter(files: DataFrame, override: str | None = None) -> DataFrame:
    """Add ``comma_count, semicolon_count, pipe_count, tab_count`` and ``delimiter``."""
    counts, winner = delimiter_vote(F.col("content"))
    names = ["comma_count", "semicolon_count", "pipe_count", "tab_count"]
    cols = {n: c for n, c in zip(names, counts)}
    cols["delimiter"] = F.lit(override) if override else winner
    return files.withColumns(cols)


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^" + BOM, "")


def split_records(text: Column, delimiter: Column) -> Column:
    """All records of a file's text, header first; empty lines give '' entries."""
    found = F.when(delimiter == DELIMITERS[0], F.regexp_extract_all(text, F.lit(RECORD_PATTERN.replace("D", DELIMITERS[0])), 1))
    for d in DELIMITERS[1:]:
        literal = "\\|" if d == "|" else d
        pattern = RECORD_PATTERN.replace("[^D", f"[^{d}").replace("|D)", f"|{literal})")
        found = found.when(delimiter == d, F.regexp_extract_all(text, F.lit(pattern), 1))
    return found


def _csv_schema(width: int) -> str:
    return ", ".join(f"c{i} STRING" for i in range(width))


def parse_fields(record: Column, delimiter: Column, width: int) -> Column:
    """The first ``width`` fields of a record as an array of text.

    Quoted fields with doubled quotes are unquoted, an empty unquoted field is
    null and spaces are kept.  Only the branch of the file's delimiter runs."""
    schema = _csv_schema(width)
    expr = None
    for d in DELIMITERS:
        opts = {"sep": d, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
        parsed = F.from_csv(record, schema, opts)
        expr = F.when(delimiter == d, parsed) if expr is None else expr.when(delimiter == d, parsed)
    return expr


def struct_to_array(struct_col: str, width: int) -> Column:
    return F.array(*[F.col(f"{struct_col}.c{i}") for i in range(width)])


def parse_header_line(line: str, delimiter: str) -> list[str]:
    """Header names of one header line, unquoted as in CSV (driver side, metadata only)."""
    rows = list(csv.reader(io.StringIO(line), delimiter=delimiter, quotechar='"', doublequote=True))
    return rows[0] if rows else []


def with_text(files: DataFrame) -> DataFrame:
    """Add ``_records`` (header first) cut from the BOM-stripped content."""
    return files.withColumn("_records", split_records(strip_bom(F.col("content")), F.col("delimiter")))


def header_line() -> Column:
    """The first line of each file's ``content``, without byte order mark and line end."""
    return F.regexp_replace(F.substring_index(strip_bom(F.col("content")), "\n", 1), "\r$", "")


def header_layouts(files: DataFrame) -> list[tuple[str, str, str]]:
    """Distinct (folder, delimiter, header line) of files that carry a delimiter.

    This is the only collect of the ingest: one row per header layout."""
    rows = files.select("folder", "delimiter", header_line().alias("h")).distinct().collect()
    return [(r["folder"], r["delimiter"], r["h"]) for r in rows]


def header_names(width: int) -> Column:
    """The raw header names of each file (first record of ``_records``), positions kept."""
    return parse_fields(F.element_at(F.col("_records"), 1), F.col("delimiter"), width)


def data_records(files_with_records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per data record: the kept file columns, ``_record_no`` (1-based after the
    header) and ``_record``.  Empty lines are skipped; repeated lines are kept."""
    # The outer form keeps Spark from inferring a filter on the array, which would
    # evaluate the record split a second time.
    return (
        files_with_records.select(*keep, F.posexplode_outer("_records").alias("_record_no", "_record"))
        .filter((F.col("_record_no") > 0) & (F.col("_record") != ""))
    )


def record_counts(files: DataFrame) -> Column:
    """Data records of a file: non-empty records after the header (quotes honoured)."""
    recs = split_records(strip_bom(F.col("content")), delimiter_vote(F.col("content"))[1])
    nonempty = F.size(F.filter(F.slice(recs, 2, 1 << 30), lambda r: r != ""))
    return F.when(F.size(recs) > 1, nonempty).otherwise(F.lit(0)).cast("long")


def parse_folder(
    landing: DataFrame,
    table: S.TableSpec,
    run: S.RunContext,
    folders: Sequence[str] | None = None,
    strict: bool = True,
    layouts: list[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Bronze rows of one dimension folder: every record of every loadable file.

    Each header name, in bronze form (lower-case, runs of non [a-z0-9] made '_'),
    names one output column; columns match by name whatever their order in the
    file.  Declared columns come first, in spec order, then any others.  All values
    stay text.  With ``strict``, files of the folder must carry the same set of
    header names.  A folder with no loadable file gives zero rows with the declared
    columns, under their bronze names; a folder absent from the landing area is an error.

    ``layouts`` may pass the folder's header layouts found beforehand (see
    ``header_layouts``), so that one pass over the landing area serves all folders."""
    folders = list(folders) if folders is not None else [table.folder]
    spark = landing.sparkSession
    in_folder = landing.filter(F.col("folder") == table.folder)
    files = loadable_files(in_folder, folders)
    files = with_delimiter(files, override=table.delimiter)
    if layouts is None:
        layouts = header_layouts(files)
    else:
        layouts = [x for x in layouts if x[0] == table.folder]
    if not layouts and not in_folder.select("path").limit(1).collect():
        raise FileNotFoundError(f"landing folder {table.folder!r} does not exist")

    declared = list(table.bronze_columns)
    if not layouts:
        return empty_bronze(spark, declared)

    width = 1
    found: list[str] = []
    sets = set()
    for _, delim, line in layouts:
        raw = parse_header_line(line, delim)
        width = max(width, len(raw))
        mapping = {r: bronze_column_name(r) for r in raw if r is not None}
        check_unique(mapping)
        names = [mapping[r] for r in raw]
        if len(set(names)) < len(names):
            raise NameCollisionError(f"a header of folder {table.folder!r} repeats a column name: {names}")
        sets.add(frozenset(names))
        for n in names:
            if n not in found:
                found.append(n)
    if strict and len(sets) > 1:
        raise ValueError(f"files of folder {table.folder!r} carry different header sets: {sorted(map(sorted, sets))}")
    out_cols = declared + [c for c in found if c not in declared]

    recs = with_text(files)
    recs = recs.withColumn("_header_struct", header_names(width))
    recs = recs.withColumn(
        "_header", F.transform(struct_to_array("_header_struct", width), lambda x: bronze_name_col(x))
    )
    rows = data_records(recs, ["path", "folder", "delimiter", "_header"])
    rows = rows.withColumn("_fields_struct", parse_fields(F.col("_record"), F.col("delimiter"), width))
    rows = rows.withColumn("_fields", struct_to_array("_fields_struct", width))
    data = [
        F.get(F.col("_fields"), F.array_position(F.col("_header"), F.lit(c)).cast("int") - 1).alias(c)
        for c in out_cols
    ]
    lineage = lineage_columns(run, F.col("path"), F.col("folder"), F.col("delimiter"))
    return rows.select(*data, *lineage)


def lineage_columns(run: S.RunContext, path: Column, folder: Column, delimiter: Column) -> list[Column]:
    return [
        F.lit(run.as_of).cast("timestamp").alias("_ingestion_time"),
        F.lit(run.load_date).cast("date").alias("_load_date"),
        F.lit(run.run_id).alias("_pipeline_run_id"),
        path.alias("_source_file"),
        folder.alias("_source_folder"),
        delimiter.alias("_delimiter_used"),
    ]


def bronze_schema(columns: Sequence[str]) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    fields += [
        T.StructField("_ingestion_time", T.TimestampType(), True),
        T.StructField("_load_date", T.DateType(), True),
        T.StructField("_pipeline_run_id", T.StringType(), True),
        T.StructField("_source_file", T.StringType(), True),
        T.StructField("_source_folder", T.StringType(), True),
        T.StructField("_delimiter_used", T.StringType(), True),
    ]
    return T.StructType(fields)


def empty_bronze(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Zero rows with the given text columns followed by the six lineage columns."""
    return spark.createDataFrame([], bronze_schema(columns))
