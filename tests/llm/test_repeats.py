"""Runs of repeated words against a search that tries every period at every word."""

import random

import pytest

from dimloom.llm.repeats import repeated_runs


def all_runs(words, least=6):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            run = words[i - q : j]
            if j > i and len(run) >= max(least, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i - q, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a a " * 7, "ab " * 30_000, "x" * 100_000]
    for _ in range(400):
        letters, words = rng.choice(["ab", "abc", "abcdefgh"]), []
        for _ in range(rng.randint(1, 9)):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 2, 4, 5])
            del words[len(words) - rng.randint(0, 2) :]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    # Overlap-free words: many squares nearby, but never a run.
    texts.append(" ".join("ab"[bin(i).count("1") % 2] for i in range(5_000)))
    return texts


def test_runs_equal_the_exhaustive_search(spark):
    texts = odd_texts()
    rows = [(i if i % 50 else None, t, "other") for i, t in enumerate(texts)] + [(7, "b b b b b b", "other")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = repeated_runs(docs).collect()
    assert len(got) == len(rows)
    expected = []
    for i, t, _ in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        runs = all_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        expected.append((i, len(words), runs, collapse(words, runs) if len(words) < 10_000 else "ab"))
    key = repr
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key) == sorted(expected, key=key)


def test_an_empty_table_gives_no_rows(spark):
    assert repeated_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("least", [8, 20])
def test_shorter_runs_can_be_left_out(spark, least):
    docs = spark.createDataFrame([(1, "a " * 7 + "b c " * 5 + "d " * 30)], "doc_id long, text string")
    (row,) = repeated_runs(docs, least_words=least).collect()
    assert [tuple(r) for r in row.runs] == [r for r in all_runs(docs.first().text.split(), least)]
