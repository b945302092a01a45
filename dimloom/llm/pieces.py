"""Token ids and counts of whole texts, encoding each distinct pre-token once.

A byte-level BPE vocabulary splits a text into pre-tokens (a word with its leading
space, a number, a run of signs or of white space) and encodes each on its own.  The
split is done here on whole Arrow batches with numpy; each distinct pre-token goes
through the tokenizer library once per Python worker, and its pieces are looked up
afterwards.  Texts for which that is not certain to equal the library's own result
(special token strings, characters outside the oldest Unicode tables) are given to the
library whole, as are all texts of tokenizers of another kind.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
import pyarrow as pa

from dimloom.llm.arrays import span_hashes, text_bytes

#: Pre-tokens a worker remembers; the memory is cleared beyond it.
REMEMBERED = 1_500_000
OTHER, LETTER, NUMBER, SPACE, UNSURE = range(5)


@functools.cache
def character_classes() -> np.ndarray:
    """Class of each character of the basic plane; UNSURE where Unicode versions disagree."""
    table = np.full(1 << 16, UNSURE, np.uint8)

    def kind(category: str, c: int) -> int:
        if c in (9, 10, 11, 12, 13, 0x85) or category[0] == "Z":
            return SPACE
        return {"L": LETTER, "N": NUMBER}.get(category[0], OTHER)

    for c in range(1 << 16):
        old, new = unicodedata.ucd_3_2_0.category(chr(c)), unicodedata.category(chr(c))
        if old != "Cn" and kind(old, c) == kind(new, c):
            table[c] = kind(new, c)
    return table


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the byte at which each starts."""
    if len(data) and data.max() < 128:
        return data.astype(np.uint32), np.arange(len(data))
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    code = lead.astype(np.uint32)
    for low, high, bits, more in ((0xC0, 0xDF, 0x1F, 1), (0xE0, 0xEF, 0x0F, 2), (0xF0, 0xFF, 0x07, 3)):
        these = np.flatnonzero((lead >= low) & (lead <= high))
        value = code[these] & bits
        for j in range(1, more + 1):
            value = value << 6 | data[at[these] + j] & 0x3F
        code[these] = value
    return code, at


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each pre-token, and for each text whether the split is sure."""
    code, at = characters(data)
    kind = np.where(code < 1 << 16, character_classes()[code & 0xFFFF], UNSURE)
    n, texts = len(code), np.searchsorted(at, offsets)
    sure = np.ones(len(offsets) - 1, bool)
    sure[np.searchsorted(texts, np.flatnonzero(kind == UNSURE), "right") - 1] = False
    new_text = np.zeros(n + 1, bool)
    new_text[texts] = True
    starts = np.ones(n + 1, bool)
    starts[1:n] = kind[1:] != kind[:-1]
    # White space before a word: all but its last character stand alone, and a last blank joins the word.
    word = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~new_text[1:n]) + 1
    starts[word - 1] = True
    starts[word] = code[word - 1] != 32
    starts |= new_text
    # 's 't 'm 'd 're 've 'll are pre-tokens of their own where one begins at the apostrophe.
    quote = np.flatnonzero((code == 39) & starts[:n])
    padded = np.concatenate([code, [0, 0, 0]])
    fresh = np.concatenate([new_text, [True, True]])
    one, two = np.where(fresh[quote + 1], 0, padded[quote + 1]), np.where(fresh[quote + 1] | fresh[quote + 2], 0, padded[quote + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
    starts[quote[short | long] + 1] = False
    starts[quote[short] + 2] = True
    starts[quote[long] + 3] = True
    return at[np.flatnonzero(starts[:n])], sure


@functools.cache
def _letters_of_bytes() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable character: its own, or 256 and up in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceTable:
    """The pieces of pre-tokens, kept in arrays sorted by the pre-tokens' hashes."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.library = None
        if path.endswith(".model"):
            import sentencepiece

            self.sentences = sentencepiece.SentencePieceProcessor(model_file=path)
            self.by_word = False
        else:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(path)
            with open(path, encoding="utf-8") as f:
                spec = json.load(f)
            split = spec.get("pre_tokenizer") or {}
            self.special = [t["content"].encode() for t in spec.get("added_tokens") or []]
            self.by_word = (
                (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) == ("ByteLevel", True, False)
                and spec.get("normalizer") is None and spec["model"].get("type") == "BPE"
                and not spec["model"].get("dropout") and not spec["model"].get("ignore_merges")
            )
            self.library.no_truncation()
            self.library.no_padding()
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def whole(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, straight from the library."""
        if self.library is None:
            return self.sentences.encode(texts, num_threads=1) if texts else []
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def _find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each pre-token its place in the table, which learns those it lacks."""
        if len(self.keys) > REMEMBERED:
            self.clear()
        hashes, first, back = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(at), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw, letters, encode = data.tobytes(), _letters_of_bytes(), self.library.model.tokenize
            ids = [[p.id for p in encode(raw[a:b].decode("latin-1").translate(letters))] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            self.first = np.insert(self.first, at[new], len(self.pool) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.keys = np.insert(self.keys, at[new], hashes[new])
            self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(count.sum()))])
            at = np.searchsorted(self.keys, hashes)
        return at[back]

    def _split(self, column: pa.Array):
        data, offsets = text_bytes(column)
        if not self.by_word:
            return data, offsets, np.zeros(0, np.int64), np.zeros(len(column), bool)
        start, sure = pre_tokens(data, offsets)
        if (data == 60).any() or any(s[:1] != b"<" for s in self.special):
            raw = data.tobytes()
            for s in self.special:
                at = raw.find(s)
                while at >= 0:
                    sure[np.searchsorted(offsets, at, "right") - 1] = False
                    at = raw.find(s, at + 1)
        return data, offsets, start, sure

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text: its pre-tokens' counts, summed; no id is made."""
        data, offsets, start, sure = self._split(column)
        out = np.zeros(len(column), np.int64)
        if len(start):
            place = self._find(data, start, np.append(start[1:], len(data)))
            sums = np.concatenate([[0], np.cumsum(self.count[place])])
            out = np.diff(sums[np.searchsorted(start, offsets)])
        odd = np.flatnonzero(~sure)
        out[odd] = [len(x) for x in self.whole([column[int(i)].as_py() or "" for i in odd])]
        return out

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's offset in it."""
        data, offsets, start, sure = self._split(column)
        flat, ends = np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        if len(start):
            place = self._find(data, start, np.append(start[1:], len(data)))
            count = self.count[place]
            sums = np.concatenate([[0], np.cumsum(count)])
            flat = self.pool[np.repeat(self.first[place] - sums[:-1], count) + np.arange(sums[-1])]
            ends = sums[np.searchsorted(start, offsets)]
        odd = np.flatnonzero(~sure)
        if len(odd):
            parts = np.split(flat, ends[1:-1])
            for i, x in zip(odd, self.whole([column[int(i)].as_py() or "" for i in odd])):
                parts[i] = np.array(x, np.uint32)
            flat, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return flat, ends


@functools.lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The worker's table for a tokenizer file, kept between tasks."""
    return PieceTable(path)
