"""Stretches of text that repeat themselves: runs of words with a short period.

A run is a stretch of consecutive words in which words ``period`` apart are identical and
that no neighbouring word extends; its period is its smallest.  Runs are found by dyadic
catchers.  Every completed block of 2^k words sets up a catcher that waits for its words to
come back between 2^k and 2^(k+1) words later.  A word that completes such a return advances
the catcher's comparison; when the next block comes back at the same distance too, the words
in between are a square, and squares of one distance that touch merge into a run.  A run of
four periods always holds two such blocks, so none is missed.

The catchers of one level work side by side on arrays, for all texts of a slice at once,
which takes time in proportion to the words and the logarithm of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import NOT_SPACE, mix, slices, span_hashes, text_bytes, word_spans

#: Periods that a run holds at least; the catchers need as many.
PERIODS = 4
#: Cells of one comparison of words around returned blocks.
CELLS = 1 << 22

_STEP = np.uint64(0xD6E8FEB86659FD93)


def _reach(words: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those ``distance`` before; fewer than ``block``."""
    out = np.zeros(len(at), np.int64)
    offsets = np.arange(block) * step
    for a in range(0, len(at), max(1, CELLS // block)):
        part = slice(a, a + max(1, CELLS // block))
        here = at[part, None] + offsets
        differ = words[here] != words[here - distance[part, None]]
        out[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), block)
    return out


def find_runs(words: np.ndarray, offsets: np.ndarray, least_words: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of every run, ordered by text, first word and period.

    ``words`` holds the hashed words of all texts, ``offsets`` where each text starts.  A run
    has at least ``least_words`` words and four periods."""
    sizes = np.diff(offsets)
    longest = int(sizes.max(initial=0))
    # Each text ends with a mark that occurs once, so nothing repeats across texts or beyond the end.
    texts, total = len(sizes), len(words) + len(sizes)
    places = np.arange(len(words)) + np.repeat(np.arange(texts), sizes)
    line = mix(np.arange(total + max(longest, 4), dtype=np.uint64) + _STEP)
    line[places] = words
    firsts, lasts, periods = (np.zeros(0, np.int64) for _ in range(3))
    level, block = line, 1
    while PERIODS * block <= longest:
        rows = len(level) // block - 1
        back = level[block : block * (rows + 1)].reshape(rows, block) == level[: block * rows : block, None]
        row, shift = np.nonzero(back[:-1] & back[1:])
        # What lies within a run of a smaller period has no smallest period of its own.
        start, end = row * block, (row + 3) * block + shift
        if len(firsts):
            order = np.argsort(firsts, kind="stable")
            covered = np.maximum.accumulate(lasts[order])
            before = np.searchsorted(firsts[order], start, "right") - 1
            new = (before < 0) | (covered[before] < end)
            row, shift = row[new], shift[new]
        order = np.lexsort((row, shift))
        row, shift = row[order], shift[order]
        head = np.ones(len(row), bool)
        head[1:] = (np.diff(shift) != 0) | (np.diff(row) != 1)
        tail = np.append(head[1:], True)[: len(row)]
        distance = shift[head] + block
        a, b = (row[head] + 1) * block + shift[head], (row[tail] + 3) * block + shift[tail]
        a = a - _reach(line, a - 1, distance, block, -1)
        b = b + _reach(line, b, distance, block, 1)
        enough = b - a + distance >= np.maximum(least_words, PERIODS * distance)
        firsts = np.append(firsts, (a - distance)[enough])
        lasts, periods = np.append(lasts, b[enough]), np.append(periods, distance[enough])
        level = mix(level[:-block] * _STEP + level[block:])
        block *= 2
    text = np.searchsorted(offsets[1:] + np.arange(1, texts + 1), firsts, "right")
    order = np.lexsort((periods, firsts))
    text, firsts = text[order], firsts[order]
    return text, firsts - offsets[text] - text, lasts[order] - firsts, periods[order]


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 6) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``runs`` and ``collapsed``.

    Words are runs of anything but ASCII white space and compare exactly.  ``runs`` lists
    every run's ``start`` (a word number from 0), ``length`` and ``period``, by start and
    then period.  ``collapsed`` is the text with one period left of each run, its words
    joined by single spaces.  A text that is null or has no word gives no runs and an empty
    text.  Ids may be null or repeat; other columns are not looked at."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, ends = text_bytes(batch.column("text"))
            first, last, offsets = word_spans(data, ends, NOT_SPACE)
            text, start, length, period = find_runs(span_hashes(data, first, last), offsets, least_words)
            change = np.zeros(len(first) + 1, np.int64)
            np.add.at(change, offsets[text] + start + period, 1)
            np.add.at(change, offsets[text] + start + length, -1)
            again, repeated = np.cumsum(change) > 0, set(text.tolist())
            collapsed = []
            for i, x in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                words = (x or b"").split()
                if i in repeated:
                    words = [w for w, drop in zip(words, again[offsets[i] : offsets[i + 1]].tolist()) if not drop]
                collapsed.append(b" ".join(words))
            each = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32()), each)
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(offsets)), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_column)
