"""Class-based scores against counts taken in plain Python, and the laws of a probability."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dimloom.llm import classes

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n ", "new", "New NEW", "É é", "x" * 50_000, "la " * 20_000]


def words(text):
    return (text or "").encode().translate(LOWER).split() + [None]


def made_up(rng, n):
    """Texts of two made-up languages whose function words and content words alternate."""
    kinds = [(["la", "le", "du"], [f"{a}{b}o" for a in "bcdfgk" for b in "aeiou"]), (["the", "of", "an"], [f"{a}{b}th" for a in "mnprst" for b in "aeiou"])]
    return [" ".join(rng.choice(kind[i % 2]) for i in range(rng.randint(1, 60))) for kind in (rng.choice(kinds) for _ in range(n))]


@pytest.fixture(scope="module")
def learned(spark):
    texts = made_up(random.Random(1), 400) + ODD
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(5)
    # Few frequent words, so that most are looked up by the join.
    return texts, classes.fit(docs, classes=8, heads=20, frequent=10)


def test_scores_by_frequency_equal_plain_counting(spark, learned):
    texts, model = learned
    counts = Counter(w for t in texts for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_words) == (total, kinds)
    new = made_up(random.Random(2), 60) + ODD + ["unheard " * 50]
    rows = [(i if i % 9 else None, t, "x", 5) for i, t in enumerate(new)] * 2
    got = classes.score(spark.createDataFrame(rows, "doc_id long, text string, word string, n long").repartition(4), model).collect()
    expected = sorted((i or 0, len(words(t)), sum(w in counts for w in words(t)), round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words(t)), 3)) for i, t, *_ in rows)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == expected
    assert all(r.score < 0 and r.perplexity > 1 for r in got)


def test_probabilities_after_any_class_add_up_to_one(spark, learned):
    _, model = learned
    table = spark.read.parquet(model.table).toPandas()
    assert len(table) == model.n_words and table.n.sum() == model.n_tokens
    inside = np.bincount(table.cls, weights=table.n / model.class_n[table.cls], minlength=8)
    assert np.allclose((10**model.follows * inside).sum(axis=1) + 10**model.unseen, 1, atol=0.02 if (inside == 0).any() else 1e-9)


def test_classes_make_new_texts_likelier(spark, learned):
    _, model = learned
    new = spark.createDataFrame([(i, t) for i, t in enumerate(made_up(random.Random(3), 100))], "doc_id long, text string")
    rows = classes.score(new, model).collect()
    assert sum(r.score for r in rows) > 0.8 * sum(r.base_score for r in rows)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = classes.fit(none)
    assert classes.score(none, model).collect() == []
    (row,) = classes.score(spark.createDataFrame([(1, "a b")], none.schema), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score <= 0


def test_history_is_the_last_head_word():
    found, offsets = classes.tokens(pa.array(["a b c", None, "B"]))
    assert offsets.tolist() == [0, 4, 5, 7]
    heads = np.union1d(found[[1]], [classes.END])
    at_b, end = classes.places(heads, found[[1]])[0], classes.places(heads, np.array([classes.END]))[0]
    assert classes.heads_before(heads, found).tolist() == [end, -1, at_b, -1, end, end, at_b]


def test_every_word_is_context_for_the_next(spark, learned):
    texts, model = learned
    table = {r.word: r for r in spark.read.parquet(model.table).collect()}
    joint, once, n = np.zeros((8, 8)), np.zeros(8), model.n_tokens
    for text in texts:
        found = classes.tokens(pa.array([text], pa.string()))[0].view(np.int64).tolist()
        for before, word in zip([int(classes.END), *found], found):
            joint[table[before].lead, table[word].cls] += 1
            once[table[before].lead] += table[word].n == 1
    sizes, after = joint.sum(axis=0), joint.sum(axis=1)
    unseen = (once + classes.PRIOR * (once.sum() + 1) / (n + 2)) / (after + classes.PRIOR)
    share = (sizes + classes.SMALL) / (sizes + classes.SMALL).sum()
    follows = (1 - unseen)[:, None] * (joint + classes.PRIOR * share) / (after + classes.PRIOR)[:, None]
    assert np.allclose(10**model.follows, follows) and np.allclose(10**model.unseen, unseen)

    new = made_up(random.Random(4), 40) + ODD + ["unheard of la unheard unheard le", "bao unheard bao dio"]
    got = classes.score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string").repartition(3), model).collect()
    assert len(got) == len(new)
    for r in got:
        score, before = 0, table[int(classes.END)].lead
        for word in classes.tokens(pa.array([new[r.doc_id]], pa.string()))[0].view(np.int64).tolist():
            w = table.get(word)
            score += math.log10(follows[before, w.cls] * w.n / sizes[w.cls]) if w else math.log10(unseen[before])
            before = w.lead if w else model.unseen_lead
        assert math.isclose(r.score, score, rel_tol=1e-9)
