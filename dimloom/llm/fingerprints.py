"""Bottom-k sketches of word shingles: small fingerprints that estimate how alike texts are.

A text's shingles are its runs of five words (white space apart, A-Z lowered); a text of
fewer words is one shingle, one of none has none.  Its fingerprint holds the ``k`` least
of their distinct hashes.  Two fingerprints merge to that of both texts together, and
give estimates of resemblance, containment and the number of distinct shingles; all are
exact for texts of fewer than ``k`` shingles.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import groups, slices, window_hashes, word_hashes

K = 128
SHINGLE_WORDS = 5
#: Groups a task holds while it merges; beyond it they are passed on as they are.
HELD_GROUPS = 20_000


def sketches(column: pa.Array, k: int = K) -> list[np.ndarray]:
    """The ``k`` least distinct shingle hashes of each text, ascending."""
    shingles, ends = window_hashes(*word_hashes(column), SHINGLE_WORDS)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        own = shingles[a:b]
        if len(own) > 4 * k:  # nearly always enough; repeats can make it too few
            part = np.unique(own[own <= np.partition(own, 2 * k)[2 * k]])
            if len(part) >= k:
                out.append(part[:k])
                continue
        out.append(np.unique(own)[:k])
    return out


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decode(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def merge_sketches(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    return np.union1d(a, b)[:k]


def distinct_shingles(sketch: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / (float(sketch[-1]) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated Jaccard similarity; two empty texts are alike, an empty and a full one are not."""
    both = merge_sketches(a, b, k)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k) / distinct_shingles(a, k))


def with_fingerprints(df: DataFrame, texts: dict[str, str], keep: list[str], likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The ``keep`` columns and, for each text column of ``texts``, its fingerprint under the name given.

    ``likeness`` names further columns, each the estimated resemblance of two of the text
    columns.  Equal texts get equal fingerprints.  A null text counts as empty."""
    first, pairs = next(iter(texts)), likeness or {}

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, first):
            made = {t: sketches(batch.column(t)) for t in texts}
            columns = [pa.array([encode(s) for s in made[t]], pa.string()) for t in texts]
            columns += [pa.array([resemblance(x, y) for x, y in zip(made[a], made[b])], pa.float64()) for a, b in pairs.values()]
            yield pa.record_batch([batch.column(c) for c in keep] + columns, names=[*keep, *texts.values(), *pairs])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema]
    kinds += [f"`{n}` string" for n in texts.values()] + [f"`{n}` double" for n in pairs]
    return df.select(*dict.fromkeys([*keep, *texts])).mapInArrow(sketch, ", ".join(kinds))


def resemblance_of(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprint columns, from 0 to 1."""

    def estimate(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([resemblance(decode(i), decode(j)) for i, j in zip(x.to_pylist(), y.to_pylist())], pa.float64())

    return F.arrow_udf(estimate, "double")(F.col(a), F.col(b))


def containment_of(a: str, b: str) -> Column:
    """Estimated share of the first column's shingles that the second has."""

    def estimate(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([containment(decode(i), decode(j)) for i, j in zip(x.to_pylist(), y.to_pylist())], pa.float64())

    return F.arrow_udf(estimate, "double")(F.col(a), F.col(b))


def merge_fingerprints(df: DataFrame, by: str, fingerprint: str = "fingerprint", k: int = K) -> DataFrame:
    """One row per value of ``by``: the fingerprint of all its texts together and their distinct shingles.

    Tasks merge what they hold before the shuffle, so a group of any size sends one row
    per task, or a few.  Rows with a null ``by`` form a group."""
    kind = df.schema[by].dataType.simpleString()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[object, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(held), of), pa.array([encode(s) for s in held.values()], pa.string())], names=[by, fingerprint])

        of = None
        for batch in batches:
            of = batch.column(by).type
            for key, text in zip(batch.column(by).to_pylist(), batch.column(fingerprint).to_pylist()):
                held[key] = merge_sketches(held.get(key, np.zeros(0, np.uint64)), decode(text), k)
            if len(held) > HELD_GROUPS:
                yield rows()
                held = {}
        if held:
            yield rows()

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, [by]):
            total = np.zeros(0, np.uint64)
            for text in group.column(fingerprint).to_pylist():
                total = merge_sketches(total, decode(text), k)
            yield pa.record_batch([group.column(by).combine_chunks().slice(0, 1), pa.array([encode(total)]), pa.array([distinct_shingles(total, k)])], names=[by, fingerprint, "n_shingles"])

    parts = df.select(by, fingerprint).mapInArrow(partial, f"`{by}` {kind}, `{fingerprint}` string")
    return parts.repartition(by).sortWithinPartitions(by).mapInArrow(final, f"`{by}` {kind}, `{fingerprint}` string, n_shingles double")
