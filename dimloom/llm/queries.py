"""The operations applied to whole tables of a folder: ``documents``, ``pages``, ``benchmark``.

Each function takes the session and a folder of Parquet tables.  Tokenizer files are
found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import classes, language, packing, personal, phrases, repair, similar, tokens, warc
from dimloom.session import scratch_path
from dimloom.sources.tables import read_table


def byte_vocabulary() -> str:
    """Path of the byte-level BPE vocabulary of 50,257 tokens."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with every fifth held out of the fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.filter(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of ten words of benchmark items."""
    found = phrases.contamination(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 1,024."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"), byte_vocabulary())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90% alike."""
    return similar.similar_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives with each payload once, as read back from the archives."""
    folder = scratch_path(spark, "archives")
    files = warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/all")
    records = warc.resolve_revisits(files, f"{folder}/all", f"{folder}/once")
    return warc.verify_archives(records, f"{folder}/once")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document written to compressed shards, and where they stand, as read back."""
    folder = scratch_path(spark, "token-ids")
    repair.write_shards(read_table(spark, data_dir, "documents"), folder, byte_vocabulary())
    return repair.read_shards(spark, folder)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of pattern matches, and all spans found."""
    docs = read_table(spark, data_dir, "documents")
    found = personal.personal_spans(docs, personal.fit(docs))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Documents in sequences of ``capacity`` tokens, an end token after each.

    No two of equal text share one, nor two of one ``source`` where there is such a column."""
    conflicts = ("source", "cluster") if "source" in docs.columns else ("cluster",)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("cluster"), *conflicts[:-1])
    lengths = tokens.count_tokens(rows, byte_vocabulary(), keep=conflicts).withColumn("n_tokens", F.col("n_tokens") + 1)
    return packing.pack(lengths, capacity, conflicts=conflicts, n_texts=docs.count())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under word classes and under word frequencies, with every seventh held out of the fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = classes.fit(docs.filter(~held_out))
    scored = classes.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
