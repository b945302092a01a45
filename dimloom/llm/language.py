"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts become sequences of lower-case letters, with one mark for anything that is not a
letter; n-grams of one to three characters are hashed to a fixed number of buckets.
Fitting counts the buckets per language in Spark; the result is one matrix of log
probabilities, of a size fixed by the buckets and the number of languages, which is
broadcast.  Scoring treats a batch of texts as a sparse matrix of n-gram occurrences and
multiplies it with that matrix.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import slices, text_bytes
from dimloom.llm.pieces import characters

BUCKETS = 1 << 16
UNDETERMINED = "und"
_MARK = 32
_WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Bytes of text scored at a time; each takes some hundred bytes meanwhile.
SCORED_BYTES = 1 << 18
#: A text's evidence counts as that of so many n-grams at most, so that scores of long texts stay comparable.
EVIDENCE = 100


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities; a last row of zeros stands for no n-gram."""

    languages: list[str]
    weights: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or the mark."""
    table = np.full(0x110000, _MARK, np.uint32)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            table[c] = ord(x.lower()[0])
    return table


def ngram_buckets(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the bucket of the n-gram that starts at each character, and each text's offset.

    N-grams without a letter or beyond their text's end get the bucket ``BUCKETS``."""
    data, offsets = text_bytes(column)
    code, at = characters(data)
    letter = _letters()[code]
    ends = np.searchsorted(at, offsets)
    has = letter != _MARK
    total, seen, out = np.zeros(len(code), np.uint32), np.zeros(len(code), bool), []
    for n, weight in enumerate(_WEIGHTS):
        total[: len(code) - n] += letter[n:] * weight
        seen[: len(code) - n] |= has[n:]
        bucket = ((total * np.uint32(0x27D4EB2F) + np.uint32(n)) >> np.uint32(16)).astype(np.int32)
        bucket[~seen] = BUCKETS
        for back in range(1, n + 1):
            bucket[np.maximum(ends[1:] - back, 0)] = BUCKETS
        out.append(bucket)
    return out, ends


def fit(docs: DataFrame, max_docs_per_language: int = 5_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit on the labelled rows; rows with a null text or label teach nothing.

    A language with more than ``max_docs_per_language`` rows is represented by about
    that many, chosen by a hash of the id.  The model takes 256 KB per language.  With no
    labelled row it knows no language."""
    rows = docs.filter(F.col(text_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("lang"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32))
    shares = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(min(1.0, max_docs_per_language / sizes[k])))])
    sample = rows.filter(F.pmod(F.xxhash64(F.coalesce("id", F.lit("")), F.lit("language")), F.lit(1_000_000)) / 1e6 < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", SCORED_BYTES):
            buckets, ends = ngram_buckets(batch.column("text"))
            labels = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(labels):
                mine = np.repeat(labels == lang, np.diff(ends))
                total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                for b in buckets:
                    total += np.bincount(b[mine], minlength=BUCKETS + 1)
        for lang, total in counts.items():
            used = np.flatnonzero(total[:BUCKETS])
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], names=["lang", "bucket", "n"])

    sums = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    place = {k: i for i, k in enumerate(languages)}
    counts[sums["bucket"].to_numpy(), [place[x] for x in sums["lang"].to_pylist()]] += sums["n"].to_numpy()
    weights = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, np.vstack([weights, np.zeros(len(languages))]).astype(np.float32))


def likelihoods(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The log likelihood of each text under each language, and how many n-grams it has."""
    buckets, ends = ngram_buckets(column)
    n = np.zeros(len(column))
    total = np.zeros((len(column), len(model.languages)))
    full = np.flatnonzero(np.diff(ends))
    for b in buckets:
        if len(full):
            total[full] += np.add.reduceat(model.weights[b], ends[full], axis=0, dtype=np.float64)
            n[full] += np.add.reduceat((b < BUCKETS).astype(np.int64), ends[full])
    return total, n


def score_texts(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability under equal priors."""
    total, n = likelihoods(model, column)
    if not model.languages:
        return [UNDETERMINED] * len(column), np.zeros(len(column))
    best = total.argmax(axis=1)
    gap = (total - total.max(axis=1, keepdims=True)) * np.minimum(1, EVIDENCE / np.maximum(n, 1))[:, None]
    score = np.where(n > 0, 1 / np.exp(gap).sum(axis=1), 0.0)
    return [model.languages[i] if k else UNDETERMINED for i, k in zip(best, n)], score


def is_known(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Whether each text is in a language of the model.

    It is not if its n-grams are less likely under every language than if all buckets were
    equally likely, as with letters that none of the languages use.  Close languages are
    not told apart by this, so a text is kept when in doubt.  A text without a letter is
    in no language; a model without languages knows all others."""
    total, n = likelihoods(model, column)
    return (n > 0) & (total.max(axis=1) >= -n * np.log(BUCKETS) if model.languages else True)


def keep_known(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows whose text is in a language of the model, by the rule of ``is_known``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, SCORED_BYTES):
            yield batch.filter(pa.array(is_known(shared.value, batch.column(text_column))))

    return docs.mapInArrow(keep, docs.schema)


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score`` from 0 to 1.

    A text that is null or has no letter gives ``und`` and score 0.  Equal likelihoods go
    to the language first in the alphabet.  Only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SCORED_BYTES):
            names, scores = score_texts(shared.value, batch.column("text"))
            yield pa.record_batch([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], names=[id_column, "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
