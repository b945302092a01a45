"""Token ids in compact binary shards: Re-Pair grammar compression with random access.

``write_shards`` encodes texts in ascending order of their ids and writes shards of about
a million token ids.  A shard repeatedly replaces its frequent pairs of neighbouring
symbols by new symbols; it stores these rules, the number of ids that each expands to, and
the remaining sequence.  Any stretch of ids can be decoded from the sums of those lengths
without expanding the rest.

File layout, little-endian: the eight bytes ``IDREPAIR``; nine 64-bit integers (texts, ids,
rules, sequence length, first rule symbol, bytes per symbol, partition, shard in the
partition, ids of the partition before this shard); then the texts' ids, a byte each that
is 1 where the id is null, the texts' token counts, the rules' left and right symbols, the
rules' expansion lengths, and the sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.arrays import slices
from dimloom.llm.files import new_file, read_file
from dimloom.llm.pieces import piece_table

MAGIC = b"IDREPAIR"
SHARD_IDS = 1_000_000
#: A pair must stand so often to become a rule; a rule itself takes the room of a few symbols.
LEAST_COUNT = 6
ROUNDS = 6
_SLOTS = 17
TWO_BYTES = 1 << 16
MANIFEST = "part long, shard long, file string, n_texts long, n_ids long"


def compress(ids: np.ndarray, least_count: int = LEAST_COUNT, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence after all replacements, the rules as rows of two symbols, and the first rule's symbol.

    Each round replaces all frequent pairs at once, the more frequent first where two
    overlap, and stops when a round has little left to replace."""
    sequence, base = ids.astype(np.uint32), int(ids.max()) + 1 if len(ids) else 0
    rules = np.zeros((0, 2), np.uint32)
    for _ in range(rounds):
        if len(sequence) < 2 * least_count:
            break
        pairs = sequence[:-1].astype(np.uint64) << np.uint64(32) | sequence[1:]
        ranked = np.sort(pairs)
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        count = np.diff(np.append(first, len(ranked)))
        often = np.flatnonzero(count >= least_count)
        often = often[np.argsort(count[often], kind="stable")]
        if base <= TWO_BYTES:  # keep symbols to two bytes while the vocabulary allows it
            often = often[max(0, len(often) - (TWO_BYTES - base - len(rules))) :]
        if not len(often):
            break
        chosen = ranked[first[often]]
        # A pair's rank is found by its hash; where two pairs meet, the rarer one waits for the next round.
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int32)
        own = ((chosen * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int32)
        rank = np.zeros(1 << _SLOTS, np.int32)
        np.maximum.at(rank, own, np.arange(1, len(chosen) + 1, dtype=np.int32))
        padded = np.zeros(len(pairs) + 2, np.int32)
        here = padded[1:-1]
        np.take(rank, slot, out=here)
        here *= np.take(np.concatenate([[np.uint64(0)], chosen]), here) == pairs
        at = np.flatnonzero((here > padded[:-2]) & (here >= padded[2:]))
        used = np.bincount(here[at], minlength=len(chosen) + 1)
        at = at[used[here[at]] >= least_count]
        if len(at) * 200 < len(sequence):
            break
        made = np.unique(here[at])
        symbol = np.zeros(len(chosen) + 1, np.uint32)
        symbol[made] = base + len(rules) + np.arange(len(made))
        new = chosen[made - 1]
        rules = np.concatenate([rules, np.stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)])
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence[at] = symbol[here[at]]
        sequence = sequence[keep]
    return sequence, rules, base


def expand(sequence: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    out = sequence.astype(np.uint32)
    while len(out):
        ruled = out >= base
        if not ruled.any():
            break
        at = np.cumsum(1 + ruled) - 1 - ruled
        wide = np.empty(at[-1] + 1 + ruled[-1], np.uint32)
        wide[at] = out
        rule = rules[out[ruled] - base]
        wide[at[ruled]], wide[at[ruled] + 1] = rule[:, 0], rule[:, 1]
        out = wide
    return out


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """The number of ids each rule expands to; a rule only uses earlier ones."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((1 if a < base else lengths[a - base]) + (1 if b < base else lengths[b - base]))
    return np.array(lengths, np.uint32)


@dataclass
class Shard:
    """A decoded shard header with its grammar; ids are expanded on demand."""

    part: int
    shard: int
    before: int
    text_ids: pa.Array
    counts: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    base: int
    sequence: np.ndarray

    def ids(self) -> np.ndarray:
        """All ids of the shard."""
        # Every rule is expanded once; the sequence then only copies.
        whole = expand(np.arange(self.base, self.base + len(self.rules), dtype=np.uint32), self.rules, self.base)
        first = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        ruled = self.sequence >= self.base
        rule = np.where(ruled, self.sequence, self.base).astype(np.int64) - self.base
        size = np.where(ruled, self.lengths[rule], 1).astype(np.int64) if len(self.rules) else np.ones(len(self.sequence), np.int64)
        at = np.cumsum(size) - size
        out = np.empty(int(size.sum()), np.uint32)
        out[at[~ruled]] = self.sequence[~ruled]
        long = np.flatnonzero(ruled)
        if len(long):
            inner = np.arange(size[long].sum()) - np.repeat(np.cumsum(size[long]) - size[long], size[long])
            out[np.repeat(at[long], size[long]) + inner] = whole[np.repeat(first[rule[long]], size[long]) + inner]
        return out

    def stretch(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``, expanding only the symbols that hold them."""
        ruled = self.sequence >= self.base
        size = np.ones(len(self.sequence), np.int64)
        size[ruled] = self.lengths[self.sequence[ruled] - self.base]
        ends = np.cumsum(size)
        a, b = np.searchsorted(ends, [start, end - 1], "right")
        if start >= end or a >= len(ends):
            return np.zeros(0, np.uint32)
        part = expand(self.sequence[a : b + 1], self.rules, self.base)
        return part[start - (ends[a] - size[a]) :][: end - start]


def pack_shard(part: int, shard: int, before: int, text_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    sequence, rules, base = compress(ids)
    kind = "<u2" if base + len(rules) <= TWO_BYTES else "<u4"
    head = np.array([len(counts), len(ids), len(rules), len(sequence), base, int(kind[-1]), part, shard, before], "<i8")
    null = text_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
    known = text_ids.fill_null(0).to_numpy().astype("<i8")
    return b"".join([MAGIC, head.tobytes(), known.tobytes(), null.tobytes(), counts.astype("<i8").tobytes(), rules.astype(kind).tobytes(), rule_lengths(rules, base).astype("<u4").tobytes(), sequence.astype(kind).tobytes()])


def unpack_shard(data: bytes | pa.Buffer) -> Shard:
    data = memoryview(data)
    if bytes(data[:8]) != MAGIC:
        raise ValueError("not a file of compressed token ids")
    texts, _, rules, length, base, width, part, shard, before = np.frombuffer(data, "<i8", 9, 8).tolist()
    at, out = 80, []
    for kind, n in (("<i8", texts), ("u1", texts), ("<i8", texts), (f"<u{width}", 2 * rules), ("<u4", rules), (f"<u{width}", length)):
        out.append(np.frombuffer(data, kind, n, at))
        at += out[-1].nbytes
    known, null, counts, pairs, lengths, sequence = out
    return Shard(part, shard, before, pa.array(known, mask=null.astype(bool)), counts, pairs.reshape(-1, 2), lengths, base, sequence)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts, append ``end_id`` to each, and write them in ascending order of their ids.

    Returns the manifest, stored beside the shards: one row per file.  A null text counts
    as empty.  Rows with equal ids follow each other in order of their texts; null ids come first."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, table, shard, before = TaskContext.get().partitionId(), piece_table(tokenizer), 0, 0
        names, counts, ids = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal shard, before, names, counts, ids
            file, n, total = f"ids-{part:06d}-{shard:06d}.rp", np.concatenate(counts), np.concatenate(ids)
            with new_file(folder, file) as out:
                out.write(pack_shard(part, shard, before, pa.concat_arrays(names), n, total))
            row = pa.record_batch([pa.array([part]), pa.array([shard]), pa.array([file]), pa.array([len(n)]), pa.array([len(total)])], names=["part", "shard", "file", "n_texts", "n_ids"])
            shard, before, names, counts, ids = shard + 1, before + len(total), [], [], []
            return row

        for batch in slices(batches, "text"):
            flat, ends = table.ids(batch.column("text"))
            names.append(batch.column("id"))
            counts.append(np.diff(ends) + 1)
            ids.append(np.insert(flat, ends[1:], end_id))
            if sum(map(len, ids)) >= SHARD_IDS:
                yield close()
        if names:
            yield close()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str, id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per text: its id, ``start`` (token ids of all texts before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian 32-bit integers.  ``with_ids`` adds them as an array."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    starts, total = {}, 0
    for part, n in manifest.groupBy("part").agg(F.sum("n_ids")).sort("part").collect():  # one number per writing task
        starts[part], total = total, total + n
    shared = spark.sparkContext.broadcast(starts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                shard = unpack_shard(read_file(folder, file))
                ids, ends = shard.ids().astype("<u4"), np.concatenate([[0], np.cumsum(shard.counts)])
                columns = [shard.text_ids, pa.array(shared.value[shard.part] + shard.before + ends[:-1]), pa.array(shard.counts), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.record_batch(columns, names=[id_column, "start", "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])])

    files = manifest.select("file").repartition(max(spark.sparkContext.defaultParallelism, len(starts)))
    return files.mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
