"""Packing of texts into token sequences of fixed length, keeping conflicting texts apart.

Best fit, longest pieces first: open bins are kept in order of the room they have left.
For each piece the search begins at the least room that holds it and goes on to the next
bin until one is compatible, so the piece lands in the tightest bin that it may enter.
A bin carries one bitmap of the sources and duplicate clusters in it; a piece may enter
only where none of its own bits is set.

Texts are dealt by a hash to shards of about ``SHARD_TEXTS`` texts, each packed on its
own, so a hot source or cluster is spread evenly.  Only ids and lengths are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import groups

SHARD_TEXTS = 10_000


def conflict_bits(columns: list[list]) -> list[int]:
    """A bitmap per row with one bit for each of its values that another row shares; nulls have none."""
    masks, used = [0] * len(columns[0]) if columns else [], 0
    for values in columns:
        often = {v: i for i, v in enumerate((v for v, n in Counter(values).items() if n > 1 and v is not None), used)}
        used += len(often)
        masks = [m | 1 << often[v] if v in often else m for m, v in zip(masks, values)]
    return masks


def best_fit(lengths: list[int], masks: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Bin, text, first token of the piece, and its length, in the order in which pieces are placed.

    A text longer than ``capacity`` fills bins of its own; what is left over is packed
    like a text.  Pieces of equal length keep the order of their texts."""
    placed, pieces, bins = [], [], 0
    for i, n in enumerate(lengths):
        for start in range(0, n - n % capacity, capacity):
            placed.append((bins, i, start, capacity))
            bins += 1
        if n % capacity:
            pieces.append((n % capacity, i))
    pieces.sort(key=lambda p: -p[0])
    room: list[tuple[int, int]] = []
    inside: dict[int, int] = {}
    for n, i in pieces:
        at, mask = bisect_left(room, (n, -1)), masks[i]
        while at < len(room) and inside[room[at][1]] & mask:
            at += 1
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b, bins = capacity, bins, bins + 1
            inside[b] = 0
        inside[b] |= mask
        if left > n:
            insort(room, (left - n, b))
        placed.append((b, i, lengths[i] - n, n))
    return placed


def pack(texts: DataFrame, capacity: int, id_column: str = "doc_id", length_column: str = "n_tokens", conflicts: tuple[str, ...] = ("source", "cluster"), n_texts: int | None = None) -> DataFrame:
    """One row per piece of a text: ``bin``, the id, ``first`` and ``length`` in tokens, and ``position`` in the bin.

    No bin exceeds ``capacity``, and no two texts of a bin share a value of a ``conflicts``
    column; a null conflicts with nothing.  Every token of every text is in one piece.
    Texts of no length, or null, are in none.  Ids may repeat.  Pass ``n_texts``, the number
    of rows, where the lengths are costly to work out, as they are otherwise needed twice."""
    rows = texts.select(F.col(id_column).alias("id"), F.coalesce(F.col(length_column), F.lit(0)).cast("long").alias("length"), *[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(conflicts)])
    kind = rows.schema["id"].dataType.simpleString()
    shards = max(1, math.ceil((texts.count() if n_texts is None else n_texts) / SHARD_TEXTS))
    names = ["bin", id_column, "first", "length", "position"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, ["shard"]):
            masks = conflict_bits([shard.column(f"c{i}").to_pylist() for i in range(len(conflicts))]) or [0] * len(shard)
            placed = best_fit(shard.column("length").to_pylist(), masks, capacity)
            if not placed:
                continue
            level: Counter[int] = Counter()
            position = []
            for b, _, _, n in placed:
                position.append(level[b])
                level[b] += n
            bins, text, first, length = zip(*placed)
            base = shard.column("shard")[0].as_py() << 32
            yield pa.record_batch([pa.array([base + b for b in bins]), shard.column("id").combine_chunks().take(pa.array(text)), pa.array(first), pa.array(length), pa.array(position)], names=names)

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(*rows.columns), F.lit(shards)).cast("long"))
    return dealt.repartition("shard").sortWithinPartitions("shard", *rows.columns).mapInArrow(fill, f"bin long, `{id_column}` {kind}, first long, length long, position long")
