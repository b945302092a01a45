"""The stages of the corpus pipeline on small stored tables; all texts and addresses are made up for the test."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimloom.session import scratch_path

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture
def stored(spark):
    def store(rows, schema=SCHEMA):
        place = scratch_path(spark, "test-documents")
        full = [(i, t, "xx", f"s{n % 3}", len(t or "")) if schema == SCHEMA else (i, t) for n, (i, t) in enumerate(rows)]
        spark.createDataFrame(full, schema).repartition(3).write.parquet(f"{place}/documents.parquet")
        return place, spark.read.parquet(f"{place}/documents.parquet")

    return store


def test_one_of_each_group_stays(spark, stored):
    """The second text shares 45 of 55 five-word shingles with the first, but 49 of 55 three-word ones."""
    words = [f"w{i}" for i in range(54)]
    first, second, clean = " ".join(words), " ".join([*words[:20], "other", *words[21:]]), sentence(2, 50)
    _, docs = stored([(5, first), (5, first), (7, second), (None, clean), (None, clean), (5, sentence(3, 40)), (9, None), (9, None), (10, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(texts, key=repr) == sorted([first, clean, sentence(3, 40), None, None, ""], key=repr)


def test_only_rows_with_a_benchmark_passage_go(spark, stored):
    item = sentence(4, 30)
    place, docs = stored([(1, sentence(5, 50)), (1, "so " + item + " then"), (None, " ".join(item.split()[3:20])), (None, sentence(6, 9)), (2, None)])
    spark.createDataFrame([("i", item), (None, None)], "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, place)
    assert sorted((r.text for r in kept.collect()), key=repr) == sorted([sentence(5, 50), sentence(6, 9), None], key=repr)


def test_personal_data_is_replaced_and_all_columns_stay(spark, stored):
    _, docs = stored([(1, "write to jo@example.com now"), (None, None), (2, ""), (2, "nothing here")])
    docs = docs.selectExpr("*", "1 AS id", "'x' AS base", "2 AS spans")
    rows = corpus_pipeline.redact_personal_data(spark, docs, "").collect()
    assert sorted((r.text or "" for r in rows)) == ["", "", "nothing here", "write to <email> now"]
    assert all((r.id, r.base, r.spans) == (1, "x", 2) and (r.n_chars or 0) == len(r.text or "") for r in rows)


def test_packing_works_without_a_source(spark, stored):
    _, docs = stored([(1, "a b c"), (2, "a b c"), (3, None)], "doc_id long, text string")
    bins = {r.doc_id: r.bin for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()}
    assert bins[1] != bins[2] and len(bins) == 3


def test_all_stages_in_a_row(spark, stored):
    item, twin = sentence(7, 30), sentence(8, 60)
    place, _ = stored([(i, sentence(100 + i, 60)) for i in range(20)] + [(30, twin), (31, twin), (32, f"{item} more"), (33, "12 34"), (34, None)])
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, place).collect()} == {*range(20), 30}


def test_long_texts_are_read_in_small_batches(spark, stored):
    rows = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.unset(rows)
    folder, docs = stored([(1, sentence(1, 9))])
    assert corpus_pipeline.keep_known_languages(spark, docs, folder).count() == 1
    assert int(spark.conf.get(rows)) <= 1_000


def test_huge_rows_reach_python_a_few_at_a_time(spark, stored):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    folder, docs = stored([(1, sentence(1, 9))])
    assert corpus_pipeline.keep_known_languages(spark, docs, folder).count() == 1

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    books = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    assert max(r.size for r in books.mapInArrow(sizes, "size long").collect()) < 5_000_000
