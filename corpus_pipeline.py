"""A corpus made ready for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables; it returns documents of the same columns, and the last one their packing.  The
Stages that remove documents decide row by row, whether or not ids are null or repeat.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import language, personal, phrases, queries, similar
from dimloom.llm.marks import without
from dimloom.session import scratch_path
from dimloom.sources.tables import read_table


#: Rows that Spark reads from Parquet, or hands to Python, at a time; texts are long, and each task holds a few such batches.
BATCH_ROWS = 500
#: Bytes that Spark hands to Python at a time, or one row: rows of an index, or of books, are megabytes each.
BATCH_BYTES = 2 << 20


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage with the session set to small batches, which stay set as the stage's result is read later."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of stored documents with a column ``_row`` that tells each from all others.

    It comes from the row's file and its place there, so it is the same on every reading."""
    return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts that are null or hold no letter go.

    Without any label all texts with a letter stay."""
    return language.keep_known(docs, language.fit(docs))


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that repeat each other, one of the least id.

    Documents repeat each other when their five-word shingles are at least 80% alike."""
    rows = numbered(docs)
    named = rows.select(F.struct("doc_id", "_row").alias("key"), "text")
    repeats = similar.similar_groups(named, 80, id_column="key", width=5).filter(F.col("key") != F.col("component_id"))
    return without(rows, repeats.select("key._row"), "_row").select(*docs.columns)


@in_small_batches
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    rows = numbered(docs)
    found = phrases.contamination(spark, rows, read_table(spark, sf_dir, "benchmark"), id_column="_row")
    return without(rows, found.filter("contaminated").select("_row"), "_row").select(*docs.columns)


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal.redact_texts(docs, personal.fit(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 2,048 tokens."""
    return queries.packed(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored before the next."""
    folder, docs = scratch_path(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
