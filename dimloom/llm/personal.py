"""Personal data in texts: certain patterns, and disguised forms found by a semi-Markov CRF.

Patterns find e-mail and IP addresses, payment cards and phone numbers; their matches
always stand.  People also write such data in ways that no pattern covers (a phone number
without its plus, an address with its dots in brackets, a card right after a phone number).
A semi-Markov conditional random field finds these: it scores whole candidate spans by
features of the span (digits, groups, check digit, marks, borders), and dynamic programming
over spans of bounded length picks the best non-overlapping set of spans and kinds at once.

The field is trained on the corpus itself: on stretches of text around pattern matches and
around numbers that are none, with part of the matches rewritten into disguised forms.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.arrays import slices

KINDS = ("email", "ip", "card", "phone")
#: Tokens of a span at most.
MAX_TOKENS = 24
#: A span is added where the field gives it at least this probability.
CONFIDENCE = 0.9

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Seven digits with little between them, or an at sign.
_NOTICED = re.compile(r"[0-9](?:[^\w\n]{0,3}[0-9]){6,}|@")
#: The word "at" before a name with dots, or with the word "dot" soon after it.
_SPELLED = re.compile(r"\b[aA][tT]\b(?=[^\w\n]{0,3}[A-Za-z0-9-]+\.[A-Za-z0-9]|.{1,40}\b[dD][oO][tT]\b)")
#: Four short numbers with dots between them, whatever stands around the dots.
_FOUR = re.compile(r"[0-9]{1,3}(?:[^\w\n]{0,2}(?:\.|\b[dD][oO][tT]\b)[^\w\n]{0,2}[0-9]{1,3}){3}(?![0-9])")

#: A dot, as a sign or a word, with more of the name behind it.
_GOES_ON = re.compile(r"\.\w|[^\w\n]{0,2}\b[dD][oO][tT]\b")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of every pattern match, by start and then by kind.

    Matches of one kind are leftmost and do not overlap; one that fails its kind's check
    is dropped."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append((start, done := m.end(), "email"))
        at = text.find("@", max(done, at + 1))
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            if len(m[0]) >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def span_features(text: str, start: int, end: int) -> list[int]:
    """The features that hold for a span, as indices below ``FEATURES``."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    words = [w.lower() for w in re.findall(r"[^\W\d_]+", span)]
    n, g = len(digits), len(groups)
    marked = "@" in span or "at" in words[1:-1]
    before, after = text[start - 1 : start], text[end : end + 1]
    holds = [
        True, marked, marked and ("." in span or "dot" in words), span.count("@") + words.count("at") > 1,
        n == 0, 0 < n < 7, 7 <= n < 10, n == 10, 11 <= n <= 13, n in (14, 15), 16 <= n <= 19, n > 19,
        g == 1, g in (2, 3), g == 4, g > 4, g == 4 and all(len(x) < 4 and int(x) < 256 for x in groups),
        14 <= n <= 19 and passes_luhn(digits), 14 <= n <= 19 and not passes_luhn(digits),
        span[0] in "+(" or span.startswith("00"), bool(words) and not marked, len(span) > 3 * max(n, 1) and not marked,
        before.isalnum() or before in ("+", "(", "@") and before != "", after.isalnum() or after in ("@", "-") and after != "",
        not span[0].isalnum() and span[0] not in "+(", not span[-1].isalnum(),
        len(words) > 5, marked and words[0] in ("at", "dot"), marked and words[-1] in ("at", "dot"), marked and " " in re.sub(r" ?\W? ?\b(?:at|dot)\b ?\W? ?", "", span, flags=re.I),
        "." in span, "-" in span, " " in span, "[" in span or "/" in span,
        before == "." and text[max(0, start - 2) : start - 1].isalnum(), bool(_GOES_ON.match(text, end)),
    ]
    return [i for i, h in enumerate(holds) if h]


FEATURES = 36


def _log_sum(values: list[float]) -> float:
    """Logarithm of the sum of the exponentials."""
    if len(values) == 1:
        return values[0]
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class Stretch:
    """A stretch of tokens with its candidate spans and their features."""

    def __init__(self, text: str, start: int, end: int, taken: list[Span] = ()) -> None:
        tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text, start, end)]
        self.tokens = tokens
        self.first, self.last, rows = [], [], []
        for i, (a, _) in enumerate(tokens):
            if not (text[a].isalnum() or text[a] in "+("):
                continue
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                b = tokens[j][1]
                if any(s < b and a < e for s, e, _ in taken) or "\n" in text[a:b]:
                    break
                span = text[a:b]
                if text[b - 1].isalnum() and (len(_DIGIT.findall(span)) >= 7 or (j > i and ("@" in span or re.search(r"\bat\b", span, re.I))) or (span[0].isdigit() and _FOUR.fullmatch(span))):
                    self.first.append(i)
                    self.last.append(j)
                    row = np.zeros(FEATURES)
                    row[span_features(text, a, b)] = 1
                    rows.append(row)
        self.features = np.array(rows).reshape(-1, FEATURES)

    def chances(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Probability of each candidate span being of each kind, and the log of the total weight of all choices."""
        score = self.features @ weights.T
        n = len(self.tokens)
        if not len(score):
            return score, 0.0
        whole = np.logaddexp.reduce(score, axis=1).tolist()
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        begins: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for i, j, w in zip(self.first, self.last, whole):
            ends[j].append((i, w))
            begins[i].append((j + 1, w))
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        for t in range(n):
            ahead[t + 1] = _log_sum([ahead[t], *(ahead[i] + w for i, w in ends[t])])
        for t in reversed(range(n)):
            behind[t] = _log_sum([behind[t + 1], *(behind[j] + w for j, w in begins[t])])
        around = np.array([ahead[i] + behind[j + 1] for i, j in zip(self.first, self.last)]) - ahead[n]
        return np.exp(score + around[:, None]), ahead[n]

    def best(self, weights: np.ndarray) -> list[tuple[int, int]]:
        """Candidate and kind of the spans in the likeliest choice."""
        score = self.features @ weights.T
        n = len(self.tokens)
        top, back = np.zeros(n + 1), [-1] * (n + 1)
        order = np.argsort(self.last, kind="stable").tolist()
        at = 0
        for t in range(n):
            top[t + 1] = top[t]
            while at < len(order) and self.last[order[at]] == t:
                k = order[at]
                if (value := top[self.first[k]] + score[k].max()) > top[t + 1]:
                    top[t + 1], back[t + 1] = value, k
                at += 1
        out, t = [], n
        while t > 0:
            if (k := back[t]) >= 0:
                out.append((k, int(score[k].argmax())))
                t = self.first[k]
            else:
                t -= 1
        return out[::-1]


def _noticed(text: str) -> list[re.Match]:
    return sorted((m for p in (_NOTICED, _SPELLED, _FOUR) for m in p.finditer(text)), key=lambda m: m.start())


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text around whatever may be personal data, apart from each other."""
    out: list[list[int]] = []
    for m in _noticed(text):
        start, end = max(0, m.start() - 60), min(len(text), m.end() + 60)
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def disguise(span: str, kind: str, way: int) -> str:
    """A form of the data that its pattern misses."""
    if kind == "email":
        name, _, host = span.partition("@")
        at, dot = ((" at ", " dot "), (" (at) ", "."), ("[at]", "[dot]"), (" AT ", " DOT "))[way % 4]
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return span.replace(".", ("[.]", " . ")[way % 2])
    if kind == "card":
        digits = re.sub(r"\D", "", span)
        return (".", "/", "  ")[way % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return (span[1:], "00" + span[1:])[way % 2]


def train(examples: list[str], rounds: int = 80, rate: float = 1.5, ridge: float = 1e-3) -> np.ndarray | None:
    """Weights per kind and feature that maximise the likelihood of the examples' spans.

    Each example is a short text.  Its pattern matches are its spans; for most of them a
    disguised form is learned too.  None without a single match to learn from."""
    made: list[tuple[Stretch, np.ndarray]] = []
    for text in examples:
        spans = [s for s in pattern_spans(text) if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in pattern_spans(text))]
        way = zlib.crc32(text.encode())
        for hidden in (False, True) if spans else (False,):
            parts, gold, at, size = [], [], 0, 0
            for a, b, kind in spans:
                if a < at:
                    continue
                new = disguise(text[a:b], kind, way) if hidden else text[a:b]
                parts += [text[at:a], new]
                size += a - at
                gold.append((size, size + len(new), kind))
                size, at = size + len(new), b
            whole = "".join(parts) + text[at:]
            stretch = Stretch(whole, 0, len(whole))
            truth = np.zeros((len(stretch.first), len(KINDS)))
            for k, (i, j) in enumerate(zip(stretch.first, stretch.last)):
                for a, b, kind in gold:
                    # A plus or bracket before a number is a token of its own and belongs to it.
                    if stretch.tokens[i][0] == a and stretch.tokens[j][1] == b:
                        truth[k, KINDS.index(kind)] = 1
            if len(truth):
                made.append((stretch, truth))
    if not any(t.any() for _, t in made):
        return None
    weights, speed = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-6)
    weights[:, 0] = -2
    for _ in range(rounds):
        slope = -ridge * weights
        for stretch, truth in made:
            slope += (truth - stretch.chances(weights)[0]).T @ stretch.features / len(made)
        speed += slope**2
        weights += rate * slope / np.sqrt(speed)
    return weights


def find_spans(text: str, weights: np.ndarray | None) -> tuple[list[Span], list[Span]]:
    """The pattern matches, and all spans: those and the ones that the field adds between them."""
    base = pattern_spans(text)
    if weights is None:
        return base, base
    more: list[Span] = []
    for start, end in stretches(text):
        inside = [s for s in base if s[0] < end and start < s[1]]
        rest = text[start:end]
        for a, b, _ in reversed(inside):
            rest = rest[: max(0, a - start)] + rest[max(0, b - start) :]
        if not _noticed(rest):
            continue
        stretch = Stretch(text, start, end, inside)
        chosen = stretch.best(weights)
        if chosen:
            chance = stretch.chances(weights)[0]
            more += [(stretch.tokens[stretch.first[k]][0], stretch.tokens[stretch.last[k]][1], KINDS[t]) for k, t in chosen if chance[k, t] >= CONFIDENCE]
    return base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def fit(docs: DataFrame, max_examples: int = 200, text_column: str = "text") -> np.ndarray | None:
    """Train on at most ``max_examples`` stretches of the corpus, chosen by their hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [t[a:b] for t in batch.column("text").to_pylist() if t for a, b in stretches(t) if b - a < 400]
            yield pa.record_batch([pa.array(found, pa.string())], names=["example"])

    examples = docs.select(F.col(text_column).alias("text")).mapInArrow(cut, "example string")
    rows = examples.distinct().orderBy(F.xxhash64("example"), "example").limit(max_examples).collect()
    return train([r["example"] for r in rows])


def personal_spans(docs: DataFrame, weights: np.ndarray | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``base`` and ``spans``, arrays of ``first, last, kind``.

    ``base`` holds the pattern matches, ``spans`` those and the added ones; places are in
    characters, ``last`` exclusive.  A null text has none.  ``redacted`` is the text with
    each span replaced by its kind in angle brackets; null stays null."""
    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("kind", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            base, spans, texts = [], [], []
            for text in batch.column("text").to_pylist():
                a, b = find_spans(text or "", weights)
                base.append([{"first": s, "last": e, "kind": k} for s, e, k in a])
                spans.append([{"first": s, "last": e, "kind": k} for s, e, k in b])
                texts.append(redact(text, b) if b else text)
            yield pa.record_batch([batch.column("id"), pa.array(base, span), pa.array(spans, span), pa.array(texts, pa.string())], names=["id", "base", "spans", "redacted"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = "array<struct<first: long, last: long, kind: string>>"
    found = rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, base {spans}, spans {spans}, redacted string")
    return found.withColumnRenamed("id", id_column)


def redact_texts(docs: DataFrame, weights: np.ndarray | None, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with each span of the text replaced by its kind in angle brackets."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            column = batch.schema.get_field_index(text_column)
            texts = [redact(t, find_spans(t, weights)[1]) if t else t for t in batch.column(column).to_pylist()]
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.types[column]))

    return docs.mapInArrow(replace, docs.schema)


def redact(text: str, spans: list[Span]) -> str:
    """The text with spans replaced; of overlapping spans the first gives its kind to the whole."""
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join(out) + text[at:]
