"""A language model over word classes, as Brown and others describe it.

Exchange clustering gives every word of the corpus one of a few classes; a text's
probability is the product, over its words, of how likely the word's class follows the class
of the word right before it, and how likely the class gives this word.

Fitting counts every word, then every pair of neighbouring words.  The pairs are stored once,
packed by word.  In each round words move side by side to the class that gains the most
likelihood from the classes before them; only the classes of the *head* words, the most
frequent ones, and sums per pair of classes return to the driver, whatever the size of the
corpus.  Tasks hold the classes of the head words.  Once these have settled, each other word
sends its class to the words after it, so that the last rounds and all probabilities rest on
every pair.

Scoring takes most words from a table of the most frequent ones, which every task holds; the
others, known and unknown, are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import mix, slices, word_hashes
from dimloom.session import scratch_path

#: The hash that stands for the end of a text, and for what comes before its first word.
END = np.uint64(1)
#: Counted keys that a task holds before it passes them on.
HELD = 1_500_000
#: Weight, in words, of the whole corpus against what was seen after one class.
PRIOR = 5.0
SMALL = 0.5


@dataclass(frozen=True)
class ClassModel:
    """Word classes and their probabilities.

    ``table`` is the folder of all words with ``word, n, cls, lead``: a word's count, its class,
    and the class it stands for when another word follows it.  The two are the same for head words."""

    table: str
    n_tokens: int
    n_words: int
    frequent: np.ndarray  #: hashes of the most frequent words, ascending
    frequent_n: np.ndarray
    frequent_class: np.ndarray
    frequent_lead: np.ndarray
    follows: np.ndarray  #: log10 of a known class given the class before
    unseen: np.ndarray  #: log10 of an unseen word given the class before
    class_n: np.ndarray
    unseen_lead: int  #: the class that an unseen word stands for when another word follows it


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and each text's offset."""
    words, offsets = word_hashes(column)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def places(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's place in an ascending table, or -1."""
    if not len(table):
        return np.full(len(words), -1)
    if len(words) < 1_000:
        at = np.minimum(np.searchsorted(table, words), len(table) - 1)
        return np.where(table[at] == words, at, -1)
    starts, shift, steps = _first_places(table)
    at = starts[words >> shift]
    for _ in range(steps):
        at += table[at] < words
        np.minimum(at, len(table) - 1, out=at)
    return np.where(table[at] == words, at, -1)


_indexed: tuple[np.ndarray, tuple[np.ndarray, np.uint64, int]] | None = None


def _first_places(table: np.ndarray) -> tuple[np.ndarray, np.uint64, int]:
    """Where to start looking for a word, by its first bits, and how far it can be from there.

    Hashes are spread evenly, so that is a few steps.  The index of the last table is kept."""
    global _indexed
    if _indexed is None or _indexed[0] is not table:
        bits = len(table).bit_length() + 2
        starts = np.searchsorted(table, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        steps = int(np.diff(np.append(starts, len(table))).max())
        _indexed = table, (np.minimum(starts, len(table) - 1), np.uint64(64 - bits), steps)
    return _indexed[1]


def heads_before(heads: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each token, the place of the word right before it, or -1 if that is no head word; texts start after an ``END``."""
    return np.append(places(heads, np.array([END])), places(heads, words)[:-1])[: len(words)]


def _entries(heads: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the word before it, as a word and what is near it.

    Head words are written as their places, others as their hashes.  A token is stored under its
    own word, near the head word before it.  Where that is no head word, it is stored under the
    word before, near its own word, whose place is then written as -1, -2 and so on.  So no word,
    however frequent, has more entries than there are head words, or than it occurs."""
    before, hashes = heads_before(heads, words), words.view(np.int64)
    place = np.append(before[1:], places(heads, words[-1:]))
    own = np.where(place >= 0, place, hashes)
    return np.where(before >= 0, own, np.append(hashes[:1], hashes[:-1])), np.where(before >= 0, before, np.where(place >= 0, -1 - place, hashes))


def _summed(words: np.ndarray, near: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    key = mix(words.view(np.uint64) + near.view(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(key)
    first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(key) else order
    return words[order[first]], near[order[first]], np.add.reduceat(n[order], first) if len(key) else n


def _tally(docs: DataFrame, of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], out: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """The entries that ``of`` makes of the words of all texts, summed within tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merge(least: int) -> Iterator[pa.RecordBatch]:
            both = _summed(*(np.concatenate(x) for x in zip(*held))) if held else ()
            held.clear()
            if both and len(both[0]) < least:
                held.append(both)
            elif both:
                yield out(*both)

        for batch in slices(batches, "text"):
            words, _ = tokens(batch.column("text"))
            held.append((*of(words), np.ones(len(words), np.int64)))
            if sum(len(x[0]) for x in held) > 2 * HELD:
                yield from merge(HELD)
        yield from merge(0)

    return docs.mapInArrow(count, schema)


def _counts(texts: DataFrame) -> DataFrame:
    """All words with their count."""
    rows = _tally(texts, lambda words: (words.view(np.int64), np.zeros(len(words), np.int64)), lambda word, _, n: pa.record_batch([pa.array(word), pa.array(n)], names=["word", "n"]), "word long, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(texts: DataFrame, heads: np.ndarray, parts: int) -> DataFrame:
    """All words with their entries: ``word, near, n``.

    Entries travel packed, those of one of ``parts`` parts of the vocabulary at a time."""

    def packed(word: np.ndarray, near: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        part = (mix(word.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        found, first = np.unique(part[order], return_index=True)
        entries = np.stack([word, near, n])[:, order]
        # Bytes of equal weight stand together, as most of the high ones are zero.
        each = [np.ascontiguousarray(entries[:, a:b]).view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(first, np.append(first[1:], len(word)))]
        return pa.record_batch([pa.array(found), pa.array(each, pa.binary())], names=["part", "entries"])

    rows = _tally(texts, lambda words: _entries(heads, words), packed, "part int, entries binary")
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(_by_word, "word long, near array<long>, n array<long>")


def _by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed entries, sorted by part, summed to one row a word."""
    held: list[np.ndarray] = []
    last, size, limit = None, 0, 2 * HELD
    for batch in batches:
        for part, entries in zip(batch.column("part").to_pylist(), batch.column("entries")):
            if part != last and held:
                yield _packed(*_summed(*np.concatenate(held, axis=1)))
                held, size, limit = [], 0, 2 * HELD
            last = part
            held.append(np.frombuffer(entries.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).reshape(3, -1))
            size += held[-1].shape[1]
            if size > limit:
                held = [np.stack(_summed(*np.concatenate(held, axis=1)))]
                size = held[0].shape[1]
                limit = 2 * max(size, HELD)
    if held:
        yield _packed(*_summed(*np.concatenate(held, axis=1)))


def _packed(word: np.ndarray, near: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(word)
    word, near, n = word[order], near[order], n[order]
    first = np.flatnonzero(np.append(True, np.diff(word) != 0))
    ends = pa.array(np.append(first, len(word)), pa.int32())
    return pa.record_batch([pa.array(word[first]), pa.ListArray.from_arrays(ends, pa.array(near)), pa.ListArray.from_arrays(ends, pa.array(n))], names=["word", "near", "n"])


@dataclass
class _Words:
    """A batch of packed words and their entries."""

    word: np.ndarray
    row: np.ndarray  #: the word of each entry
    near: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Words:
        near, n = batch.column("near"), batch.column("n")
        row = np.repeat(np.arange(batch.num_rows), np.diff(near.offsets.to_numpy()))
        return cls(batch.column("word").to_numpy(), row, near.flatten().to_numpy(), n.flatten().to_numpy())

    def only(self, keep: np.ndarray) -> _Words:
        return _Words(self.word, self.row[keep], self.near[keep], self.n[keep])

    def rows(self, keep: np.ndarray) -> _Words:
        """Some of the words, with their entries."""
        here = keep[self.row]
        return _Words(self.word[keep], (np.cumsum(keep) - 1)[self.row[here]], self.near[here], self.n[here])

    def before(self, size: int) -> _Words:
        """Without the entries that tell what comes after a word."""
        return self.only((self.near >= 0) & (self.near < size))

    def total(self) -> np.ndarray:
        return np.bincount(self.row, weights=self.n, minlength=len(self.word)).astype(np.int64)


@dataclass
class _Classes:
    """The classes of the words that others follow, and how often one class follows another."""

    heads: int
    lead: np.ndarray  #: by place: classes of the head words, then of the other words of each class; -1: none yet
    joint: np.ndarray  #: tokens by class before them and own class
    other: int = 0  #: the class of words that nothing is known about

    def chooser(self, moving: np.ndarray) -> Callable[[_Words], np.ndarray]:
        """A function that gives words the class that best follows the classes before them; of the head words, only some move."""
        heads, lead, joint, other, count = self.heads, self.lead, self.joint, self.other, len(self.joint)
        likely = np.log((joint + SMALL) / (joint.sum(axis=0) + SMALL * count))

        def choose(words: _Words) -> np.ndarray:
            cls = lead[words.near]
            seen = cls >= 0
            left = np.bincount(words.row[seen] * count + cls[seen], weights=words.n[seen], minlength=len(words.word) * count).reshape(-1, count)
            gain = left @ likely
            mine = np.flatnonzero((words.word >= 0) & (words.word < heads))
            old = mine[lead[words.word[mine]] >= 0]
            # A word's own part in its class is left out.
            was = lead[words.word[old]]
            rest = np.maximum(joint.T[was] - left[old], 0) + SMALL
            gain[old, was] = (left[old] * np.log(rest / rest.sum(axis=1, keepdims=True))).sum(axis=1)
            found = np.where(left.any(axis=1), gain.argmax(axis=1), other)
            stays = old[~moving[words.word[old]]]
            found[stays] = lead[words.word[stays]]
            return found

        return choose


def _moved(contexts: DataFrame, state: _Classes, choose: Callable[[_Words], np.ndarray]) -> np.ndarray:
    """The leads after all head words took their best class."""
    size = len(state.lead)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("word"), pa.array(choose(_Words.of(batch).before(size)), pa.int32())], names=["word", "cls"])

    found = contexts.filter(F.col("word").between(0, state.heads - 1)).mapInArrow(move, "word long, cls int").toArrow()
    lead = state.lead.copy()
    lead[found["word"].to_numpy()] = found["cls"].to_numpy()
    return lead


def _related(contexts: DataFrame, heads: int, lead: np.ndarray, count: int, choose: Callable[[_Words], np.ndarray] | None) -> tuple[_Classes, np.ndarray]:
    """How often classes follow each other, and after each class, how many words that occur once.

    Words that are no head words have the class that ``choose`` gives them."""

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count + 2) * count, np.int64)
        for batch in batches:
            words = _Words.of(batch).before(len(lead))
            mine = (words.word >= 0) & (words.word < heads)
            own = np.full(len(mine), -1)
            own[mine] = lead[words.word[mine]]
            if choose:
                own[~mine] = choose(words.rows(~mine))
            once = words.total() == 1
            known = words.only((lead[words.near] >= 0) & (own[words.row] >= 0))
            before = lead[known.near]
            sums[: count * count] += np.bincount(before * count + own[known.row], weights=known.n, minlength=count * count).astype(np.int64)
            sums[count * count : -count] += np.bincount(before[once[known.row]], minlength=count)
            sums[-count:] += np.bincount(own[once & (own >= 0)], minlength=count)
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at), pa.array(sums[at])], names=["at", "n"])

    found = contexts.mapInArrow(relate, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros((count + 2) * count)
    sums[found["at"].to_numpy()] = found["n"].to_numpy()
    table = sums.reshape(-1, count)
    return _Classes(heads, lead, table[:count], int(table[-1].argmax())), table[-2]


def _with_all_before(contexts: DataFrame, heads: int, count: int, choose: Callable[[_Words], np.ndarray]) -> DataFrame:
    """The packed words, each also with the classes of the words before it that are no head words."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words.of(batch)
            after = words.only((words.near < 0) | (words.near >= heads))
            to = np.where((after.near < 0) & (after.near >= -heads), -1 - after.near, after.near)
            yield pa.record_batch([pa.array(to), pa.array(heads + choose(words.before(heads))[after.row]), pa.array(after.n)], names=["word", "near", "n"])

    sent = contexts.mapInArrow(send, "word long, near long, n long").groupBy("word", "near").agg(F.sum("n").alias("n"))
    more = sent.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("more"))
    none = F.array().cast("array<bigint>")
    return contexts.join(more, "word", "full").select("word", *(F.concat(F.coalesce(c, none), F.coalesce(f"more.{c}", none)).alias(c) for c in ("near", "n")))


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The most frequent words by descending count, and ``END`` in any case."""
    return counts.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(limit).toArrow()


def fit(docs: DataFrame, text_column: str = "text", classes: int = 64, heads: int = 1 << 18, frequent: int = 1 << 18, rounds: int = 5) -> ClassModel:
    """Learn from all texts; a null text is an empty one.

    Words are runs of anything but ASCII white space, with A-Z lowered; the end of a text is
    a word too.  Tasks hold the classes of the ``heads`` most frequent words while fitting, and
    the ``frequent`` most frequent words when scoring, 24 bytes each.  The other words count
    just as much, but their classes are sent from task to task.  Without any text the model
    knows no word."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "word-classes")
    texts = docs.select(F.col(text_column).alias("text"))
    _counts(texts).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts, heads)["word"].to_numpy().view(np.uint64)
    seeds = top[top != END][:classes]
    top = np.union1d(top, [END])

    _pairs(texts, top, 1 + (n_tokens >> 20)).write.parquet(f"{folder}/pairs")
    contexts = spark.read.parquet(f"{folder}/pairs")

    # The most frequent words start a class each; all others join them.
    lead = np.full(len(top) + classes, -1)
    lead[places(top, seeds)] = np.arange(len(seeds))
    state, _ = _related(contexts.filter(F.col("word").isin(places(top, seeds).tolist())), len(top), lead, classes, None)
    everyone, nobody = np.ones(len(top), bool), np.zeros(len(top), bool)
    first = None
    for i in range(rounds):
        if i == rounds - 1:
            # From here on, words that are no head words count by their class.
            first = state.chooser(nobody)
            _with_all_before(contexts, len(top), classes, first).write.parquet(f"{folder}/all-pairs")
            contexts = spark.read.parquet(f"{folder}/all-pairs")
            state, _ = _related(contexts, len(top), np.append(state.lead[: len(top)], np.arange(classes)), classes, first)
        # Half of the head words move at a time, so that two that belong together don't swap.
        choose = state.chooser(everyone if i < 2 else np.arange(len(top)) % 2 == i % 2)
        state, _ = _related(contexts, len(top), _moved(contexts, state, choose), classes, choose)
    final, n_heads, size = state.chooser(nobody), len(top), len(state.lead)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words.of(batch).before(size)
            cls, mine = final(words), (words.word >= 0) & (words.word < n_heads)
            word = np.where(mine, top.view(np.int64)[np.where(mine, words.word, 0)], words.word)
            lead = np.where(mine, cls, first(words.before(n_heads)))
            yield pa.record_batch([pa.array(word), pa.array(words.total()), pa.array(cls, pa.int32()), pa.array(lead, pa.int32())], names=["word", "n", "cls", "lead"])

    contexts.mapInArrow(name, "word long, n long, cls int, lead int").write.parquet(f"{folder}/words")
    state, new = _related(contexts, len(top), state.lead, classes, final)
    after, sizes = state.joint.sum(axis=1), state.joint.sum(axis=0)
    # Words seen once tell how often a word not seen yet turns up.
    unseen = (new + PRIOR * (new.sum() + 1) / (n_tokens + 2)) / (after + PRIOR)
    follows = (1 - unseen)[:, None] * (state.joint + PRIOR * (sizes + SMALL) / (sizes + SMALL).sum()) / (after + PRIOR)[:, None]
    known = _most_frequent(spark.read.parquet(f"{folder}/words"), frequent)
    words = known["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    n, cls, lead = (known[c].to_numpy()[order] for c in ("n", "cls", "lead"))
    return ClassModel(f"{folder}/words", n_tokens, n_words, words[order], n, cls, lead, np.log10(follows), np.log10(unseen), sizes, state.other)


def _base(model: ClassModel, n: np.ndarray) -> np.ndarray:
    """log10 of each token by its frequency alone; ``n`` is 0 for an unseen word."""
    return np.log10((n + 1) / (model.n_tokens + model.n_words + 1))


def _points(model: ClassModel, before: np.ndarray, n: np.ndarray, cls: np.ndarray) -> np.ndarray:
    """log10 of each token by the model, after a word of class ``before``; ``n`` is 0 for an unseen word."""
    with np.errstate(divide="ignore"):
        return np.where(n > 0, model.follows[before, cls] + np.log10(n / np.maximum(model.class_n[cls], 1)), model.unseen[before])


def score(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those that the model
    was fitted on.  ``score`` is the log10 probability of the text under the model,
    ``base_score`` that under word frequencies alone, each raised by one.  A null text is an
    empty one.  Ids may be null or repeat; other columns are not looked at."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "text-scores")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = spark.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = shared.value, TaskContext.get().partitionId() << 36
        own = np.log10(m.frequent_n / np.maximum(m.class_n[m.frequent_class], 1))
        base = _base(m, m.frequent_n)
        for batch in slices(batches, "text"):
            words, offsets = tokens(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            place = places(m.frequent, words)
            before = np.append(places(m.frequent, np.array([END])), place[:-1])
            here, led = place >= 0, before >= 0
            cls = np.where(here, m.frequent_class[place], -1) if len(m.frequent) else place
            lead = np.where(led, m.frequent_lead[before], -1) if len(m.frequent) else np.where(np.append(True, words[:-1] == END), m.unseen_lead, -1)
            points = own[place[here]] + np.where(led[here], m.follows[lead[here], cls[here]], 0)
            sums = [np.bincount(text[here], weights=x, minlength=batch.num_rows).astype(float) for x in (base[place[here]], points)]
            # The other words, each with the class before it and the class after it; -1 where that is such a word too.
            away = np.flatnonzero(~here)
            hashes = words.view(np.int64)
            each = pa.StructArray.from_arrays([pa.array(hashes[away]), pa.array(lead[away], pa.int32()), pa.array(np.append(cls[1:], -1)[away], pa.int32())], ["word", "before", "after"])
            rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(away, offsets), pa.int32()), each)
            # Two of them in a row.
            second = np.flatnonzero(~here & (lead < 0))
            both = pa.StructArray.from_arrays([pa.array(hashes[second - 1]), pa.array(hashes[second])], ["first", "word"])
            couples = pa.ListArray.from_arrays(pa.array(np.searchsorted(second, offsets), pa.int32()), both)
            yield pa.record_batch(
                [pa.array(row + np.arange(batch.num_rows)), batch.column("id"), pa.array(np.diff(offsets)), pa.array(np.bincount(text[here], minlength=batch.num_rows)), *map(pa.array, sums), rest, couples],
                names=["row", "id", "n_tokens", "n_known", "base_score", "score", "rest", "couples"])
            row += batch.num_rows

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            before, after, counts, times, n, cls, lead = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("before", "after", "counts", "times", "n", "cls", "lead"))
            points = np.where(before >= 0, _points(m, before, n, cls), 0) + np.where(after >= 0, m.follows[lead, after], 0)
            yield pa.record_batch([batch.column("row"), pa.array(times * (counts & (n > 0))), pa.array(times * counts * _base(m, n)), pa.array(times * points)], names=["row", "more_known", "more_base", "more_score"])

    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(known, f"row long, id {kind}, n_tokens long, n_known long, base_score double, score double, rest array<struct<word:long,before:int,after:int>>, couples array<struct<first:long,word:long>>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    least = int(min(model.frequent_n[model.frequent != END], default=model.n_tokens))
    rare = spark.read.parquet(model.table).filter(F.col("n") <= least)
    lead = F.coalesce("lead", F.lit(model.unseen_lead))
    single = stored.select("row", F.explode("rest").alias("w")).groupBy("row", "w.word", "w.before", "w.after").agg(F.count("*").alias("times")).withColumn("counts", F.lit(True))
    couples = stored.select("row", F.explode("couples").alias("w")).groupBy("row", "w.first", "w.word").agg(F.count("*").alias("times"))
    couples = couples.join(rare.select(F.col("word").alias("first"), "lead"), "first", "left").select("row", "word", lead.alias("before"), F.lit(-1).alias("after"), "times", F.lit(False).alias("counts"))
    found = single.unionByName(couples).join(rare, "word", "left").select("row", "before", "after", "counts", "times", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("cls", F.lit(0)).alias("cls"), lead.alias("lead"))
    more = found.mapInArrow(looked_up, "row long, more_known long, more_base double, more_score double").groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more_known", "more_base", "more_score")))
    total = {c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("n_known", "more_known"), ("base_score", "more_base"), ("score", "more_score"))}
    return (stored.drop("rest", "couples").join(more, "row", "left").withColumns(total)
            .select(F.col("id").alias(id_column), "n_tokens", "n_known", "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))
