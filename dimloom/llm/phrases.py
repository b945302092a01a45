"""A positional inverted index of a corpus, and phrase and proximity search in it.

``build_index`` stores, for every run of texts of about a megabyte, the postings of each
of its words: a sorted table of words (as 64-bit hashes) with the positions of each.  As
a run holds whole texts, any phrase can be looked up in a run on its own, so the corpus
is never shuffled and a hot word is spread over all runs.

``find`` looks phrases up in every run: it starts from the positions of a phrase's rarest
word, moved back by the word's offset in the phrase, and keeps those that the next rarer
words confirm at their own offsets.  With ``slop``, a word may stand up to that many
places from where the phrase would have it.  Phrases go to the tasks in blocks of bounded
size.  ``contamination`` marks texts that hold passages of given items this way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.arrays import ALPHANUMERIC, slices, word_hashes
from dimloom.session import scratch_path

#: Words of phrases that are sent to the tasks at once; 16 MB at most with their hashes.
BLOCK_WORDS = 1_000_000
_LOW = np.uint64(32)
#: A run is a row of megabytes.  Parquet looks at its pages' size after each, not after a hundred, so that no
#: page, nor the buffers that pack and unpack it, grows to many runs.
_PAGES = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1, "parquet.block.size": 16 << 20}
_INDEX = "run long, ids binary, words binary, terms binary, starts binary, positions binary"


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the index of all texts at ``path`` (Parquet) and return it as read from there.

    A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z are
    lowered.  A null text has no words.  Ids must be integers; they may repeat or be null."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            words, ends = word_hashes(batch.column("text"), ALPHANUMERIC)
            order = np.argsort(words, kind="stable").astype(np.uint32)
            ranked = words[order]
            first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(words) else np.zeros(0, np.int64)
            parts = [pa.array([x], pa.binary()) for x in (_ids_bytes(batch.column("id")), ends.astype("<u4").tobytes(), ranked[first].tobytes(), first.astype("<u4").tobytes(), order.tobytes())]
            yield pa.record_batch([pa.array([run]), *parts], names=["run", "ids", "words", "terms", "starts", "positions"])
            run += 1

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Small row groups let the tasks that search share a file, with a few runs in memory each.
    rows.mapInArrow(index, _INDEX).write.mode("errorifexists").options(**_PAGES).parquet(path)
    return docs.sparkSession.read.schema(_INDEX).parquet(path)


def _ids_bytes(column: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("id", pa.int64())])) as out:
        out.write_batch(pa.record_batch([column], names=["id"]))
    return sink.getvalue().to_pybytes()


def _ids(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_all().column("id").combine_chunks()


def match(terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, words: np.ndarray, lengths: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the phrases stand in one run: phrase, first position, greatest shift of a word.

    ``words`` has a row of word hashes per phrase, of which the first ``lengths`` count.
    A shift of 0 is the exact phrase."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(words):
        return none, none, none
    counts = np.diff(np.append(starts, len(positions)))
    known, back = np.unique(words, return_inverse=True)
    at = np.minimum(np.searchsorted(terms, known), len(terms) - 1)
    place = np.where(terms[at] == known, at, -1)[back].reshape(words.shape)
    inside = np.arange(words.shape[1]) < lengths[:, None]
    live = np.flatnonzero((place >= 0).all(axis=1, where=inside) & (lengths > 0))
    if not len(live):
        return none, none, none
    place, inside = place[live], inside[live]
    frequency = np.where(inside, counts[place], np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    rare = order[:, 0]
    term = place[np.arange(len(live)), rare]
    n = counts[term]
    row = np.repeat(np.arange(len(live)), n)
    flat = np.repeat(starts[term] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    start = positions[flat].astype(np.int64) - rare[row]
    shift = np.zeros(len(row), np.int64)
    postings = np.repeat(np.arange(len(terms), dtype=np.uint64), counts) << _LOW | positions
    for j in range(1, words.shape[1]):
        offset = order[row, j]
        due = inside[row, offset]
        wanted = start + offset
        good = (start >= 0) & (wanted < 1 << 31)
        key = place[row, offset].astype(np.int64) << 32 | np.maximum(wanted, 0)
        after = np.searchsorted(postings, key.astype(np.uint64))
        away = np.full(len(row), slop + 1)
        for near in (after, after - 1):
            real = (near >= 0) & (near < len(postings))
            gap = np.abs(postings[np.where(real, near, 0)].astype(np.int64) - key)
            away = np.where(real, np.minimum(away, gap), away)
        keep = ~due | good & (away <= slop)
        shift = np.maximum(shift, np.where(due, away, 0))[keep]
        row, start = row[keep], start[keep]
        if not len(row):
            return none, none, none
    fits = start >= 0
    return live[row[fits]], start[fits], shift[fits]


def phrase_windows(items: pa.Table, width: int) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``width`` words of the items' texts: ids, item of each window, words, lengths.

    An item of fewer words, but not none, is one window."""
    hashes, ends = word_hashes(items.column("text").combine_chunks(), ALPHANUMERIC)
    n = np.diff(ends)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    item = np.repeat(np.arange(len(n)), count)
    first = ends[:-1][item] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    lengths = np.minimum(n, width)[item]
    places = np.minimum(first[:, None] + np.arange(width), max(len(hashes) - 1, 0))
    words = hashes[places] if len(hashes) else np.zeros((0, width), np.uint64)
    return items.column("id").to_pylist(), item, np.where(np.arange(width) < lengths[:, None], words, np.uint64(0)), lengths


def find(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Texts of the index that hold windows of the items, with the places.

    One row per text and block of items: ``run`` and ``place`` (where the index has it),
    ``doc_id``, ``hits``, an array of ``item_id, first, length, shift`` in order of
    ``first``, a word position in the text.  ``shift`` 0 is an exact phrase; up to
    ``slop``, words stand close to their places.  No row for a text without a hit."""
    spark = index.sparkSession
    phrases = items.select(F.col(id_column).cast("string").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = phrases.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 2 * width / BLOCK_WORDS))  # a word takes two bytes at least, and is in up to `width` windows
    found = None
    for b in range(blocks):
        part = phrases if blocks == 1 else phrases.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b)
        shared = spark.sparkContext.broadcast(phrase_windows(part.distinct().toArrow(), width))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, item, words, lengths = shared.value
            for batch in batches:
                for row in range(batch.num_rows):
                    ends, terms, starts, positions = (np.frombuffer(batch.column(c)[row].as_buffer(), k) for c, k in (("words", "<u4"), ("terms", "<u8"), ("starts", "<u4"), ("positions", "<u4")))
                    phrase, at, shift = match(terms, starts.astype(np.int64), positions, words, lengths, slop)
                    if not len(phrase):
                        continue
                    text = np.searchsorted(ends, at, "right") - 1
                    whole = at + lengths[phrase] <= ends[text + 1]
                    hits = np.unique(np.stack([text, at - ends[text], item[phrase], lengths[phrase], shift])[:, whole], axis=1)
                    if not hits.shape[1]:
                        continue
                    text, at, which, length, shift = hits
                    cut = np.append(np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])), len(text))
                    own = text[cut[:-1]]
                    found = pa.StructArray.from_arrays([pa.array([names[i] for i in which], pa.string()), pa.array(at), pa.array(length), pa.array(shift)], names=["item_id", "first", "length", "shift"])
                    run = np.full(len(own), batch.column("run")[row].as_py())
                    yield pa.record_batch([pa.array(run), pa.array(own), _ids(batch.column("ids")[row].as_py()).take(pa.array(own)), pa.ListArray.from_arrays(pa.array(cut, pa.int32()), found)], names=["run", "place", "doc_id", "hits"])

        hits = index.mapInArrow(search, "run long, place long, doc_id long, hits array<struct<item_id: string, first: long, length: long, shift: long>>")
        found = hits if found is None else found.unionByName(hits)
    return found


def indexed_texts(index: DataFrame) -> DataFrame:
    """Every text of the index: ``run, place, doc_id, n_words``."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                n = np.diff(np.frombuffer(batch.column("words")[row].as_buffer(), "<u4").astype(np.int64))
                run = np.full(len(n), batch.column("run")[row].as_py())
                yield pa.record_batch([pa.array(run), pa.array(np.arange(len(n))), _ids(batch.column("ids")[row].as_py()), pa.array(n)], names=["run", "place", "doc_id", "n_words"])

    return index.select("run", "ids", "words").mapInArrow(texts, "run long, place long, doc_id long, n_words long")


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, width: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per text: how many of its words lie in a window of ``width`` words of an item.

    ``n_words``, ``n_hit``, ``n_items`` and ``items`` (the items' ids as sorted strings),
    ``contaminated`` where ``n_hit`` is over 0.  A text or item without words, or null,
    has no hits.  The index is stored under the session's checkpoint folder."""
    index = build_index(docs, scratch_path(spark, "phrase-index"), id_column, text_column)
    hits = find(index, items, width, 0, item_column, item_text_column)
    places = F.array_sort(F.transform(F.flatten(F.collect_list("hits")), lambda h: F.struct(h["first"].alias("first"), (h["first"] + h["length"]).alias("end"), h["item_id"].alias("item_id"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("places", start, lambda s, p: F.struct(F.greatest(s["end"], p["end"]).alias("end"), (s["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(s["end"], p["first"]))).alias("n")), lambda s: s["n"])
    per_text = hits.groupBy("run", "place").agg(places.alias("places")).select(
        "run", "place", covered.alias("n_hit"), F.array_sort(F.array_distinct("places.item_id")).alias("items"))
    return indexed_texts(index).join(per_text, ["run", "place"], "left").select(
        F.col("doc_id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
