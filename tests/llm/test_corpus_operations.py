"""Corpus operations against brute force, exact round trips and held-out accuracy, on rows made up here."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimloom.llm import fingerprints, language, packing, personal, phrases, repair, similar, tokens, transcripts, warc
from dimloom.llm.pieces import PieceTable
from dimloom.session import scratch_path

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]
#: Texts that are missing, empty, without words, repeated, or long.
ODD = [None, "", " \n\t ", "a", "a", "one two", "é" * 5, "x" * 300_000, "1.2.3 + 4 @ 5"]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, **more):
    """Ids from 0, the texts, and columns whose names the operations use themselves."""
    rows = [(i, t, None, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} string" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string, n_tokens string{kinds}").repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + [sentence(rng, rng.randint(1, 200)) for _ in range(60)]


def test_pieces_equal_the_library_on_random_text():
    rng, library = random.Random(1), PieceTable(vocabulary())
    signs = "ab 'stmdrevel\n\t.é1²漢<|>😀\x1c\x85​ǅ_-"
    made = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    made += ["<|endoftext|>a", "don't we'll I'M 's", *(f" {chr(c)}{chr(c)} b" for c in range(1, 0x2100))]
    flat, ends = library.ids(pa.array(made))
    assert [flat[a:b].tolist() for a, b in zip(ends, ends[1:])] == library.whole(made)


def test_token_counts(spark, texts):
    expected = [len(x) for x in PieceTable(vocabulary()).whole([t or "" for t in texts])]
    got = {r.doc_id: r for r in tokens.count_tokens(table(spark, texts), vocabulary(), limit=50).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == expected
    assert all(got[i].n_bytes == len((t or "").encode()) and got[i].over_limit == (expected[i] > 50) for i, t in enumerate(texts))


def test_token_shards_round_trip(spark, texts):
    folder = scratch_path(spark, "test-shards")
    repair.write_shards(table(spark, texts), folder, vocabulary())
    rows = sorted(repair.read_shards(spark, folder, with_ids=True).collect())
    start = 0
    for row, ids in zip(rows, PieceTable(vocabulary()).whole([t or "" for t in texts]), strict=True):
        ids = [*ids, 0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("ids", [[], [3], [7] * 999, [1, 2] * 500, [1, 2, 3, 4, 1, 2, 3] * 80 + list(range(90))])
def test_grammar_and_random_access(ids):
    ids = np.array(ids, np.uint32)
    shard = repair.unpack_shard(repair.pack_shard(0, 0, 0, pa.array([1, None]), np.array([0, len(ids)]), ids))
    assert (shard.ids() == ids).all() and shard.text_ids.to_pylist() == [1, None]
    for a, b in ((0, 1), (5, 5), (3, 60), (0, len(ids))):
        assert (shard.stretch(a, b) == ids[a:b]).all()


def test_language_on_held_out_texts(spark):
    """Two invented languages that differ in their endings."""
    rng = random.Random(3)
    made = [" ".join(rng.choice(WORDS) + ("ung", "ción")[i % 2] for _ in range(20)) for i in range(200)] + [None, "", "12 !"]
    labels = [("de", "es")[i % 2] for i in range(200)] + ["de", "es", None]
    docs = table(spark, made, lang=labels)
    got = {r.doc_id: r for r in language.predict(docs, language.fit(docs.filter("doc_id < 100"))).collect()}
    assert all(got[i].lang_pred == labels[i] and 0.5 < got[i].score <= 1 for i in range(100, 200))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in range(200, 203))
    unlabelled = language.fit(docs.filter("false"))
    assert {r.lang_pred for r in language.predict(docs, unlabelled).collect()} == {"und"}


def test_the_corpus_keeps_held_out_texts_of_known_languages(spark):
    """Invented languages; the last text has letters that no labelled one uses."""
    rng = random.Random(3)
    made = [" ".join(rng.choice(WORDS) + ("ung", "ción")[i % 2] for _ in range(20)) for i in range(200)] + [None, "12 !", "это другой язык"]
    labels = [("de", "es")[i % 2] if i < 100 else None for i in range(203)]
    kept = corpus_pipeline.keep_known_languages(spark, table(spark, made, lang=labels), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))
    kept = corpus_pipeline.keep_known_languages(spark, table(spark, made, lang=[None] * 203), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(200), 202]


def test_fingerprints(spark, texts):
    near = [t and t + " more words" for t in texts]
    made = fingerprints.with_fingerprints(table(spark, texts, other=near), {"text": "a", "other": "b"}, ["doc_id"], {"alike": ("text", "other")})
    rows = {r.doc_id: r for r in made.withColumn("again", fingerprints.resemblance_of("a", "b")).withColumn("held", fingerprints.containment_of("a", "b")).collect()}
    assert rows[3].a == rows[4].a and rows[0].a == rows[1].a == rows[2].a

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    for i, t in enumerate(texts):
        x, y = shingles(t), shingles(near[i])
        exact = len(x & y) / len(x | y) if x | y else 1
        assert abs(rows[i].alike - exact) < 0.15 and rows[i].again == rows[i].alike and 0 <= rows[i].held <= 1
    merged = fingerprints.merge_fingerprints(made.selectExpr("doc_id % 2 AS part", "a AS fingerprint"), "part").collect()
    for r in merged:
        n = len(set().union(*(shingles(t) for i, t in enumerate(texts) if i % 2 == r.part)))
        assert abs(r.n_shingles / n - 1) < 0.35


def find_groups(texts, percent=90, width=3):
    """Components of texts with a Jaccard similarity of ``percent`` hundredths or more, all pairs compared."""
    sets = []
    for t in texts:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [(i, len(x), g) for i, (x, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("tile", [4000, 7])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, tile):
    """Chains of small edits, so that many pairs lie close to the threshold."""
    rng, made = random.Random(8), list(ODD)
    for length in (30, 90, 200, 200):
        base = sentence(rng, length).split()
        for _ in range(25):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, length // 50))):
                edited[rng.randrange(length)] = rng.choice(WORDS)
            made.append(" ".join(edited))
            if rng.random() < 0.3:
                base = edited
    monkeypatch.setattr(similar, "TILE", tile)
    assert sorted(map(tuple, similar.similar_groups(table(spark, made)).collect())) == find_groups(made)
    assert sorted(map(tuple, similar.similar_groups(table(spark, made), 80, width=5).collect())) == find_groups(made, 80, 5)


@pytest.mark.parametrize("percent", [70, 80, 90, 95])
def test_pairs_at_the_threshold_share_a_key(percent):
    assert (1 - (percent / 100) ** similar.ROWS_PER_KEY) ** similar.keys_for(percent) <= 1e-9


def test_only_equal_sets_link_at_a_hundred_percent(spark):
    made = ["a b c d", "A b  c d", "a b c e", "a b c d a b c d", None, None]
    assert sorted(map(tuple, similar.similar_groups(table(spark, made), 100).collect())) == find_groups(made, 100)


def test_texts_without_an_id_are_linked(spark):
    text = sentence(random.Random(3), 80)
    docs = spark.createDataFrame([(None, text), (None, text + " end"), (3, text + " end end"), (4, "alone here")], "doc_id long, text string")
    assert sorted((r.component_id for r in similar.similar_groups(docs).collect())) == [3, 3, 3, 4]


def test_phrases_and_proximity(spark, texts):
    passage = sentence(random.Random(77), 14)
    words = passage.split()
    docs = [*texts, f"Before {passage.upper()}, after", " ".join(words[:9]), " ".join([*words[:5], "zzz", *words[5:12]])]
    items = spark.createDataFrame([("long", passage), ("none", None), ("short", "zzz"), ("empty", "")], "item_id string, text string")
    index = phrases.build_index(table(spark, docs), scratch_path(spark, "test-index"))
    n = len(texts)
    exact = {(r.doc_id, h.item_id, h.first, h.length) for r in phrases.find(index, items).collect() for h in r.hits}
    assert exact == {(n, "long", i, 10) for i in range(1, 6)} | {(n + 2, "short", 5, 1)}
    near = {(r.doc_id, h.shift) for r in phrases.find(index, items, slop=1).collect() for h in r.hits if h.item_id == "long"}
    assert near >= {(n, 0), (n + 2, 1)}
    got = {r.doc_id: r for r in phrases.contamination(spark, table(spark, docs), items).collect()}
    assert len(got) == len(docs) and got[n].n_hit == 14 and got[n].items == ["long"] and got[n + 2].n_hit == 1
    assert [i for i, r in got.items() if r.contaminated and i < n] == []


def test_phrases_in_an_index_of_very_many_partitions(spark):
    """The runs are numbered as those of the last partition that Spark can have."""
    index = phrases.build_index(table(spark, ["one two", "two three"]).coalesce(1), scratch_path(spark, "test-far-index"))
    far = index.withColumn("run", F.col("run") + F.lit((2**31 - 1) << 32))
    items = spark.createDataFrame([("a", "three")], "item_id string, text string")
    found = {(r.run, r.place, r.doc_id) for r in phrases.find(far, items).collect()}
    texts = {(r.run, r.place, r.doc_id) for r in phrases.indexed_texts(far).collect()}
    assert len(texts) == 2 and len(found) == 1 and found < texts and {d for _, _, d in found} == {1}


def test_archives_hold_each_payload_once(spark):
    pages = [(5, "u5", "same"), (2, "u2", "same"), (9, None, None), (1, "u\r\n1", ""), (7, "u7", "é\r\n\r\nx"), (None, "u0", "same")]
    folder = scratch_path(spark, "test-archives")
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{folder}/all")
    first = warc.resolve_revisits(files, f"{folder}/all", f"{folder}/once")
    expected = {(5, "revisit", 2), (2, "response", None), (9, "revisit", 1), (1, "response", None), (7, "response", None), (None, "revisit", 2)}
    rows = warc.verify_archives(first, f"{folder}/once").collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in rows} == expected
    assert {r.payload_digest for r in rows if r.page_id in (2, 5)} == {base64.b32encode(hashlib.sha1(b"same").digest()).decode()}
    again = warc.resolve_revisits(first.select("file").distinct(), f"{folder}/once", f"{folder}/again")
    assert {(r.page_id, r.record_type, r.refers_to) for r in again.collect()} == expected


def test_personal_data(spark):
    """Addresses and numbers are made up for the test."""
    rng = random.Random(4)
    cards = ["4539 1488 0343 6467", "4111111111111111"]
    made = [f"{sentence(rng, 8)} jo.{i}@mail{i}.example.com {sentence(rng, 6)} +1 (132) 555-{1000 + i} {sentence(rng, 5)} {rng.choice(cards)} end" for i in range(60)]
    texts = [*made, None, "", "call 1 (132) 555-1234 today", "a@b.c@d.e 1.2.3.4.5 999.1.1.1 +1+1 1234567", "9" * 50_000]
    weights = personal.fit(table(spark, made))  # what has no pattern match counts as harmless, so disguised forms stay out
    got = {r.doc_id: r for r in personal.personal_spans(table(spark, texts), weights).collect()}
    assert [s.kind for s in got[0].base] == ["email", "phone", "card"]
    assert got[60].redacted is None and got[61].redacted == "" and not got[64].base
    assert [(s.first, s.last, s.kind) for s in got[63].base] == [(0, 5, "email"), (10, 17, "ip")]
    assert all(set(r.base) <= set(r.spans) for r in got.values())
    hidden = [f"{sentence(rng, 5)} {1 + i % 9} (132) 555-{2000 + i} {sentence(rng, 5)}" for i in range(50)]
    assert sum(any(k == "phone" for _, _, k in personal.find_spans(t, weights)[1]) for t in hidden) >= 40
    assert sum(bool(personal.find_spans(sentence(rng, 60), weights)[1]) for _ in range(50)) == 0
    assert personal.fit(table(spark, ["nothing here", None])) is None


@pytest.mark.parametrize("kind, data", [("email", "jo@example.com"), ("email", "jo.1@mail1.example.com"), ("ip", "10.0.0.7"), ("ip", "192.168.10.20"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (132) 555-1234")])
def test_every_disguised_form_is_a_candidate(kind, data):
    """Addresses and numbers are made up for the test."""
    for way in range(12):
        form = personal.disguise(data, kind, way)
        text = f"we had {form} in there"
        found = [personal.Stretch(text, a, b) for a, b in personal.stretches(text)]
        assert form in {text[s.tokens[i][0] : s.tokens[j][1]] for s in found for i, j in zip(s.first, s.last)}


def test_packing_keeps_conflicts_apart(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 0, 1, 30, 99, 100, 250]), "hot" if i % 3 == 0 else rng.choice([None, "a", "b"]), str(i // 4)) for i in range(400)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster string"), 100).collect()
    bins, pieces = {}, {}
    for r in packed:
        bins.setdefault(r.bin, []).append(r)
        pieces.setdefault(r.doc_id, []).append((r.first, r.length))
    assert {i: n for i, n, _, _ in rows if n} == {i: sum(n for _, n in p) for i, p in pieces.items()}
    for inside in bins.values():
        assert sum(r.length for r in inside) <= 100
        for column in (2, 3):
            values = [rows[r.doc_id][column] for r in inside if rows[r.doc_id][column] is not None]
            assert len(values) == len(set(values))


def test_best_fit_goes_on_to_the_tightest_compatible_bin():
    placed = packing.best_fit([60, 50, 40], [1, 2, 1], 100)
    assert [(b, i) for b, i, _, _ in placed] == [(0, 0), (1, 1), (1, 2)]


def test_roles_of_held_out_transcripts(spark):
    """Chat turns are made up for the test; a third of them have no marker."""
    rng, rows, truth = random.Random(9), [], []
    for i in range(120):
        lines, states, turns = [], [], []
        for t in range(rng.randint(2, 8)):
            role = ("user", "assistant")[t % 2]
            marker = "" if rng.random() < 0.33 and t else ("User: ", "Assistant: ")[t % 2]
            said = [sentence(rng, rng.randint(3, 9)) for _ in range(rng.randint(1, 3))]
            lines.append(marker + "\n".join(said))
            states += [f"{'M' if marker else 'B'}-{role}"] + [f"I-{role}"] * (len(said) - 1)
            turns.append((role, "\n".join(said)))
        rows.append((i, "\n\n".join(lines), states))
        truth.append(turns)
    docs = spark.createDataFrame([*rows, (120, None, None), (121, " \n", [])], "id long, text string, states array<string>")
    got = {r.id: r for r in transcripts.parse_transcripts(docs, transcripts.fit(docs.filter("id < 60")), ["id"]).collect()}
    assert sum(list(zip(got[i].roles, got[i].texts)) == truth[i] for i in range(60, 120)) >= 57
    assert got[120].roles == got[121].roles == [] and got[120].rendered == ""


@pytest.mark.parametrize("reply", ["A", "Answer: 42", "one\n\ntwo\n\n\n  three", "User\u2028 data: none", "[a] first\n[b] second"])
def test_replies_come_back_unchanged(spark, reply):
    """Chat turns made up for the test, with replies that look like markers or hold blank lines."""
    chat = [("user", "bo ka ti?"), ("assistant", "ne fu.\n\nla mo."), ("user", "so?"), ("assistant", "ri.")]
    states = ["M-user", "M-assistant", "I-assistant", "M-user", "M-assistant"]
    written = lambda turns: "\n\n".join(f"{role.title()}: {text}" for role, text in turns)
    model = transcripts.fit(spark.createDataFrame([(written(chat), states)] * 20, "text string, states array<string>"))
    asked = [("user", "bo?"), ("assistant", reply), ("user", "so?"), ("assistant", reply)]
    assert transcripts.turns(written(asked), model) == asked


def test_empty_tables(spark):
    none = table(spark, ODD).filter("false")
    assert tokens.count_tokens(none, vocabulary()).count() == 0
    assert similar.similar_groups(none).count() == 0
    assert personal.personal_spans(none, personal.fit(none)).count() == 0
    assert packing.pack(tokens.count_tokens(none, vocabulary()), 10, conflicts=()).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert phrases.contamination(spark, none, items).count() == 0
    assert phrases.contamination(spark, table(spark, ODD), items).filter("contaminated").count() == 0
    folder = scratch_path(spark, "test-none")
    repair.write_shards(none, folder, vocabulary())
    assert repair.read_shards(spark, folder).count() == 0
    pages = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{folder}/all")
    assert warc.resolve_revisits(pages, f"{folder}/all", f"{folder}/once").count() == 0
