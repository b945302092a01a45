"""Speaker roles of raw chat transcripts, recovered by a hidden Markov model.

A transcript is plain text in which turns follow each other, some headed by a speaker
marker ("User:", "### Assistant", "[system]") and some not.  The hidden state of a line is
its speaker's role and whether the line begins a turn, with a marker or without.  What is
seen of a line is its possible marker, whether a blank line stands before it, its length
and its last sign.  The model's probabilities are counts over labelled transcripts; the
Viterbi path gives the turns, which are then rendered in one canonical form.  A line loses
its first word only where the path takes that word for a marker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import slices

ROLES = ("system", "user", "assistant")
#: Lines of each role that begin a turn with a marker, begin one without, and continue a turn.
STATES = tuple(f"{part}-{role}" for part in "MBI" for role in ROLES)
_MARKER = re.compile(
    r"\s*(?P<open>#{1,6} ?|\*\*|\[|<\|?)?(?P<word>system|user|human|assistant|ai|bot|question|answer|q|a)"
    r"(?P<close>(?:\*\*|\]|\|?>)?(?::(?:\*\*)?)?)(?:(?<=[\]>:])|(?<=:\*\*)|(?=\s*$)) ?", re.I)
_START = "start"


@dataclass(frozen=True)
class Line:
    """A line that holds anything: its place among all lines, where its possible marker ends (0: none), and what is seen of it."""

    place: int
    marker_end: int
    seen: tuple[str, ...]


def read_lines(text: str | None, markers: frozenset[str] | None = None) -> list[Line]:
    """The lines that hold more than white space.

    With ``markers``, only markers whose word and signs are both among them count."""
    out, blank = [], True
    for place, line in enumerate((text or "").split("\n")):
        if not line.strip(" \t\r\f\v"):
            blank = True
            continue
        found = _MARKER.match(line)
        marker = (f"word {found['word'].lower()}", f"signs {(found['open'] or '').strip()} {found['close']}") if found else ()
        if markers is not None and not markers.issuperset(marker):
            found, marker = None, ()
        end = found.end() if found else 0
        said = line[end:].rstrip()
        out.append(Line(place, end, (*(marker or ("no marker",)), f"blank {blank}", f"length {min(len(said).bit_length(), 10)}", f"sign {said[-1:] if said[-1:] in '.?!:' else ''}")))
        blank = False
    return out


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: of each state after the start and after each state, and of each sight in each state."""

    first: np.ndarray
    after: np.ndarray
    sights: dict[str, np.ndarray]
    #: Words and signs of the markers that headed a turn in the labelled transcripts.
    markers: frozenset[str]

    def states(self, seen: list[tuple[str, ...]]) -> list[int]:
        """The likeliest sequence of states; of equal ones the earlier state in ``STATES``."""
        unknown = np.zeros(len(STATES))
        score, back = None, []
        for sights in seen:
            here = sum((self.sights.get(s, unknown) for s in sights), unknown)
            if score is None:
                score = self.first + here
                continue
            ways = score[:, None] + self.after
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + here
        if score is None:
            return []
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit(labelled: DataFrame, max_transcripts: int = 5_000, text_column: str = "text", states_column: str = "states") -> RoleModel:
    """Count over at most about ``max_transcripts`` labelled transcripts, chosen by a hash of their text.

    ``states`` has one of ``STATES`` for each line that holds more than white space; a
    transcript with another number of labels, or a null, teaches nothing."""
    rows = labelled.filter(F.col(text_column).isNotNull() & F.col(states_column).isNotNull()).select(F.col(text_column).alias("text"), F.col(states_column).alias("states"))
    share = min(1.0, max_transcripts / max(1, rows.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[str, str]] = Counter()
        for batch in slices(batches, "text"):
            for text, states in zip(batch.column("text").to_pylist(), batch.column("states").to_pylist()):
                lines = read_lines(text)
                if len(lines) != len(states) or not set(states) <= set(STATES):
                    continue
                total.update(zip([_START, *states], states))
                total.update((sight, state) for line, state in zip(lines, states) for sight in line.seen)
        yield pa.record_batch([pa.array([k for k, _ in total], pa.string()), pa.array([k for _, k in total], pa.string()), pa.array(list(total.values()), pa.int64())], names=["what", "state", "n"])

    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6 < share)
    counts = sample.mapInArrow(count, "what string, state string, n long").groupBy("what", "state").agg(F.sum("n").alias("n")).collect()
    markers = frozenset(what for what, state, _ in counts if state[0] == "M" and what.startswith(("word ", "signs ")))
    table: dict[str, np.ndarray] = {}
    for what, state, n in counts:
        table.setdefault(what, np.full(len(STATES), 0.1))[STATES.index(state)] += n
    flat = np.full(len(STATES), 0.1)
    after = np.array([table.pop(s, flat) for s in STATES])
    first = table.pop(_START, flat)
    in_state = after.sum(axis=0) + first
    return RoleModel(np.log(first / first.sum()), np.log(after / after.sum(axis=1, keepdims=True)), {k: np.log(v / in_state) for k, v in table.items()}, markers)


def turns(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """Role and text of each turn.

    A text keeps its lines as they are, blank ones too.  Not part of it are the marker, the
    rest of a line that holds a marker alone, and one blank line before the next turn."""
    lines, raw = read_lines(text, model.markers), (text or "").split("\n")
    begun: list[tuple[str, int, int]] = []
    for line, state in zip(lines, model.states([line.seen for line in lines])):
        part, role = STATES[state].split("-")
        if part != "I" or not begun or begun[-1][0] != role:
            begun.append((role, line.place, line.marker_end if part == "M" else 0))
    out = []
    for i, (role, first, marker_end) in enumerate(begun):
        last = begun[i + 1][1] if i + 1 < len(begun) else len(raw)
        if i + 1 < len(begun) and last - 1 > first and not raw[last - 1].strip():
            last -= 1
        said = [raw[first][marker_end:], *raw[first + 1 : last]]
        if marker_end and len(said) > 1 and not said[0].strip():
            del said[0]
        out.append((role, "\n".join(said)))
    return out


def render(said: list[tuple[str, str]]) -> str:
    """The canonical form of a conversation."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in said)


def parse_transcripts(transcripts: DataFrame, model: RoleModel, keys: list[str], text_column: str = "text") -> DataFrame:
    """One row per input row: the ``keys``, ``roles`` and ``texts`` of the turns in order, and the ``rendered`` conversation.

    A text that is null or holds nothing has no turns and renders as an empty text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            said = [turns(t, model) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([*(batch.column(k) for k in keys), *(pa.array([[turn[i] for turn in s] for s in said], pa.list_(pa.string())) for i in (0, 1)), pa.array([render(s) for s in said], pa.string())], names=[*keys, "roles", "texts", "rendered"])

    rows = transcripts.select(*keys, F.col(text_column).alias("text"))
    kinds = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(parse, f"{kinds}, roles array<string>, texts array<string>, rendered string")
