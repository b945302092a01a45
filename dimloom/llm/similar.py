"""Texts linked by the Jaccard similarity of their word shingles, and the groups they form.

A text's set holds its distinct runs of a few words.  Equal sets count as one from the
start.  What is left is compared in tiles:

1. Each set gets a bitmap, about four bits per shingle, and min-hash keys.  Sets that
   share a key meet in a tile.  There are as many keys as the threshold needs: a pair
   right at it shares none with a probability of at most ``MISSED``, and a closer pair
   less often still.
2. In a tile, ordered by size, only sets of compatible sizes meet, and the bits one
   bitmap has over the other bound their overlap from above.  Pairs that could reach the
   threshold tie sets to coarse clusters; each tile returns no more ties than sets.  Keys
   that the same sets share make one tile.
3. Only the texts of coarse clusters are read again.  Within a cluster the same bound
   comes first, then the sorted shingle arrays are intersected exactly.

A tile with more than ``TILE`` sets is cut into bands of compatible sizes and chunks of
those, and each pair of chunks becomes a tile of its own, so no task holds a whole hot
group and no pair is left out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import groups, mix, slices, window_hashes, word_hashes
from dimloom.llm.marks import chosen_marks, passes
from dimloom.operators.graph import link_components
from dimloom.session import cut_lineage, scratch_path

ROWS_PER_KEY = 3
#: Probability that a pair at the threshold shares no key, at most.
MISSED = 1e-9
#: Sets that one tile compares at most, but for the two chunks of a cut one.
TILE = 4_000


def keys_for(percent: int) -> int:
    """How many min-hash keys a threshold needs."""
    return 1 if percent >= 100 else math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS_PER_KEY)))


@functools.cache
def _factors(keys: int) -> np.ndarray:
    return np.random.default_rng(31_337).integers(0, 1 << 62, (keys * ROWS_PER_KEY, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Hashed bits of a set, in 64-bit words; the width is a power of two from four bits a shingle up."""
    width = max(64, 1 << int(4 * len(shingles) - 1).bit_length())
    at = (shingles >> np.uint64(7)) & np.uint64(width - 1)
    bits = np.zeros(width, np.uint8)
    bits[at.astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view("<u8")


def set_keys(shingles: np.ndarray, keys: int) -> np.ndarray:
    """Min-hash keys, each over ``ROWS_PER_KEY`` hash functions."""
    factors = _factors(keys)
    least = np.array([(shingles * f).min() for f in factors[:, 0]]) if len(shingles) > 50_000 else (shingles * factors).min(axis=1)
    rows = least.reshape(keys, ROWS_PER_KEY)
    total = np.arange(keys, dtype=np.uint64)
    for j in range(ROWS_PER_KEY):
        total = mix(total + rows[:, j])
    return total


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, ascending."""
    hashes, ends = window_hashes(*word_hashes(column), width)
    for a, b in zip(ends[:-1], ends[1:]):
        yield np.unique(hashes[a:b])


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that two different sets share with negligible probability."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)]).tobytes()


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """Rows of bitmaps at a smaller width: bits that fall together are joined."""
    while bits.shape[1] > words:
        half = bits.shape[1] // 2
        bits = bits[:, :half] | bits[:, half:]
    return bits


def tile_groups(sizes: np.ndarray, bits: list[bytes], percent: int, exact: Callable[[int, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """The group of each of a tile's sets, as a number below their count.

    ``sizes`` ascend.  Two sets link if their bitmaps let them reach ``percent`` and, where
    given, ``exact(i, candidates)`` confirms it.  Pairs that earlier links have joined
    already are not compared."""
    n = len(sizes)
    widths = np.array([len(b) // 8 for b in bits])
    last = np.searchsorted(sizes * percent, sizes * 100, "right")  # sizes beyond it are too large to link
    group = np.arange(n)
    for width in np.unique(widths):
        # Sets of this width, and the wider ones that the largest of them can still reach.
        own = np.flatnonzero(widths == width)
        reach = np.arange(own[0], max(int(last[own[-1]]), own[-1] + 1))
        rows = np.concatenate([_fold(np.frombuffer(b"".join(bits[i] for i in reach[widths[reach] == w]), "<u8").reshape(-1, w), width) for w in np.unique(widths[reach])])
        ones = np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
        for i in own.tolist():
            a, b = i + 1, int(last[i])
            others = np.flatnonzero(group[a:b] != group[i]) + a
            if not len(others):
                continue
            at = others - reach[0]
            both = np.bitwise_count(rows[at] & rows[i - reach[0]]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[i] - (ones[i - reach[0]] - both), sizes[others] - (ones[at] - both))
            near = others[100 * most >= percent * (sizes[i] + sizes[others] - most)]
            if exact is not None and len(near):
                near = near[exact(i, near)]
            for j in near.tolist():
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
    return group


def _in_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """The rows of each ``key`` with a column ``tile``: sets of one key that could link share one at least.

    Rows have ``key``, ``node``, ``size`` and ``members``, the number of rows of their key."""
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent))).cast("long")
    chunks = F.ceil(F.col("members") / TILE)
    chunk = F.pmod(F.xxhash64("node"), chunks)
    # Of a cut tile: this chunk with each of its own band, of the next band and of the one before.
    tile = F.when(chunks == 1, F.array(F.struct(F.lit(-9).cast("long").alias("band"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))).otherwise(
        F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1), lambda c: F.array(
            F.struct((2 * band).alias("band"), F.least(chunk, c).alias("a"), F.greatest(chunk, c).alias("b")),
            F.struct((2 * band + 1).alias("band"), chunk.alias("a"), c.alias("b")),
            F.struct((2 * band - 1).alias("band"), c.alias("a"), chunk.alias("b"))))))
    return rows.withColumn("tile", F.explode(tile)).drop("members")


def _links(tiled: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links between the sets of each tile: ``left`` and ``right``, the least set of those it joins."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, ["key", "band", "a", "b"]):
            if len(tile) < 2:
                continue
            nodes, confirm = tile.column("node").to_numpy(), None
            if exact:
                sets = [np.frombuffer(x, "<u8") for x in tile.column("shingles").to_pylist()]

                def confirm(i: int, near: np.ndarray, sets=sets) -> np.ndarray:
                    shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for j in near])
                    return 100 * shared >= percent * (len(sets[i]) + np.array([len(sets[j]) for j in near]) - shared)

            group = tile_groups(tile.column("size").to_numpy(), tile.column("bits").to_pylist(), percent, confirm)
            least = np.full(len(group), np.iinfo(np.int64).max)
            np.minimum.at(least, group, nodes)
            tied = nodes != least[group]
            yield pa.record_batch([pa.array(least[group][tied]), pa.array(nodes[tied])], names=["left", "right"])

    columns = ["node", "size", "bits", *(["shingles"] if exact else [])]
    return (tiled.select("key", "tile.band", "tile.a", "tile.b", *columns)
            .repartition("key", "band", "a", "b").sortWithinPartitions("key", "band", "a", "b", "size", "node")
            .mapInArrow(compare, "left long, right long").distinct())


def similar_groups(docs: DataFrame, percent: int = 90, id_column: str = "doc_id", text_column: str = "text", width: int = 3) -> DataFrame:
    """One row per input row: the id, ``n_shingles``, and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z lowered; a shingle is
    ``width`` of them in a row.  Two texts link when their sets' intersection is at least
    ``percent`` hundredths of their union; ``component_id`` is the least id reachable over
    links, the text's own included.  A text of fewer words than ``width`` is one shingle; a
    text without words, or null, has none and links with nothing.  Ids may repeat: such
    rows are compared like any others."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("mark", F.xxhash64("id", "text"))
    kind = source.schema["id"].dataType.simpleString()
    place, n_keys = scratch_path(spark, "shingle-sets"), keys_for(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, keys, bits = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                digests.append(set_digest(s) if len(s) else None)
                keys.append(set_keys(s, n_keys).view(np.int64) if len(s) else None)
                bits.append(bitmap(s).tobytes() if len(s) else None)
            yield pa.record_batch([batch.column("id"), batch.column("mark"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())], names=["id", "mark", "size", "digest", "keys", "bits"])

    source.mapInArrow(describe, f"id {kind}, mark long, size long, digest binary, keys array<long>, bits binary").write.parquet(f"{place}/rows")
    rows = spark.read.parquet(f"{place}/rows")

    # Equal sets are one node from here on.
    (rows.filter("digest is not null").groupBy("digest")
     .agg(F.min("id").alias("first_id"), F.min("mark").alias("mark"), F.min("size").alias("size"), F.first("keys").alias("keys"), F.first("bits").alias("bits"))
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{place}/sets"))
    sets = spark.read.parquet(f"{place}/sets")
    links = _linked_sets(source, sets, percent, width) if percent < 100 else None
    joined = sets.select("digest", "node", "first_id")
    joined = joined.join(links, "node", "left").withColumn("component", F.coalesce("component", "node")) if links else joined.withColumn("component", F.col("node"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("digest", "component_id")
    return rows.select("id", "size", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _linked_sets(source: DataFrame, sets: DataFrame, percent: int, width: int) -> DataFrame:
    """``node, component`` of the sets that link."""
    keyed = sets.select("node", "size", F.explode("keys").alias("set_key"))
    # Keys with one set are dropped; those that the same sets share count once.
    shared = keyed.groupBy("set_key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("key")).filter("members > 1")
    met = keyed.join(shared, "set_key").drop("set_key").distinct()
    tiled = _in_tiles(met, percent).join(sets.select("node", "bits"), "node")
    coarse = cut_lineage(link_components(_links(tiled, percent, exact=False)).withColumnsRenamed({"component": "key"})
                         .join(sets.select("node", "digest", "mark"), "node"))
    wanted = source.sparkSession.sparkContext.broadcast(chosen_marks(coarse, "mark"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(passes(wanted.value, b.column("mark").to_numpy()))) for b in batches)
        for batch in slices(chosen, "text"):
            found = list(shingle_sets(batch.column("text"), width))
            yield pa.record_batch([batch.column("mark"), pa.array([set_digest(s) for s in found], pa.binary()), pa.array([len(s) for s in found], pa.int64()), pa.array([bitmap(s).tobytes() for s in found], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())], names=["mark", "digest", "size", "bits", "shingles"])

    again = source.select("text", "mark").mapInArrow(read_sets, "mark long, digest binary, size long, bits binary, shingles binary")
    # One row of each set: rows that repeat an id and its text share the mark.
    clustered = again.join(coarse, ["digest", "mark"]).dropDuplicates(["node"]).drop("digest", "mark")
    counts = coarse.groupBy("key").agg(F.count("*").alias("members"))
    return link_components(_links(_in_tiles(clustered.join(counts, "key"), percent), percent, exact=True))
