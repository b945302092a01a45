"""Delivery reports against plain Python over the same rows, compared row by row or day by day."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.operators import quality as Q
from dimloom.plans import deliveries as D
from dimloom.plans import hierarchy as H
from dimloom.plans.silver import classify_from, silver_reconciliation
from dimloom.sources.tables import materialize, read_table


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def classified(spark, folder, t):
    """key, valid, load date and run of every row."""
    rows = classify_from(spark, folder, t).prepared.select(F.col(t.keys[0]).cast("string"), Q.VALID, "_load_date", "_pipeline_run_id")
    return [(r[0] or None, *r[1:]) for r in rows.collect()]


def test_changes_equal_a_comparison_with_all_earlier_rows(spark, tables):
    expected = {}
    for t in S.DEFAULT_SPECS:
        rows = [r.asDict() for r in read_table(spark, tables, t.name).collect()]
        rows = [(r["_load_date"], r["_source_file"], tuple(v and v.strip(" ") for c, v in r.items() if c[0] != "_"), (r[t.keys[0].lower()] or "").strip(" ")) for r in rows]
        seen, keys = set(), set()
        for day in sorted({r[0] for r in rows}):
            today = [r for r in rows if r[0] == day]
            for _, file, values, key in today:
                kind = 3 if values in seen else 2 if key and key in keys else 1
                n = expected.setdefault((t.name, day, file), [0, 0, 0, 0])
                n[0] += 1
                n[kind] += 1
            seen |= {r[2] for r in today}
            keys |= {r[3] for r in today}
    got = {(r.table_name, r.load_date, r.source_file): list(r)[3:] for r in D.delivery_change_detection(spark, tables).collect()}
    assert got == expected


def test_resolution_equals_plain_matching(spark, tables):
    expected = set()
    for t in S.DEFAULT_SPECS:
        bad, good = defaultdict(list), defaultdict(list)
        for key, valid, day, _ in classified(spark, tables, t):
            (good if valid else bad)[key].append(day)
        for key, days in bad.items():
            found = min(good[key]) if key is not None and key in good else None
            expected.add((t.name, key, len(days), min(days), max(days), found, "open" if found is None else "covered" if found <= min(days) else "resolved"))
    assert {tuple(r) for r in D.quarantine_resolution(spark, tables).collect()} == expected


def test_history_equals_a_recount_for_every_run(spark, tables):
    rows = {t.name: classified(spark, tables, t) for t in S.DEFAULT_SPECS}
    runs = {}
    for part in rows.values():
        for _, _, day, run in part:
            runs[run] = min(day, runs.get(run, day))
    expected, so_far = set(), set()
    for run in sorted(runs, key=lambda r: (runs[r], r)):
        so_far.add(run)
        for name, part in rows.items():
            known = [r for r in part if r[3] in so_far]
            kept, bad = len({r[0] for r in known if r[1]}), sum(not r[1] for r in known)
            expected.add((run, name, runs[run], sum(r[3] == run for r in part), len(known), kept, bad, len(known) - kept - bad))
    got = D.silver_refresh_history(spark, tables, database="trend")
    assert {tuple(r) for r in got.collect()} == expected
    last = max(runs, key=lambda r: (runs[r], r))
    assert {tuple(r)[1:5] for r in got.filter(F.col("run_id") == last).select("run_id", "table_name", "bronze_rows", "silver_rows", "bad_rows").collect()} == {
        (r.table_name, r.bronze_rows, r.silver_rows, r.bad_rows) for r in silver_reconciliation(spark, tables).collect()}


def test_a_repeated_run_replaces_its_figures(spark, sf0001):
    figures = D.silver_refresh_history(spark, sf0001, database="trend_again")
    other = figures.limit(1).withColumn("run_id", F.lit("former"))
    materialize(figures.withColumn("new_rows", F.lit(-1).cast("long")).unionByName(other), D.HISTORY_TABLE, "trend_again")
    D.silver_refresh_history(spark, sf0001, database="trend_again")
    stored = spark.table(f"trend_again.{D.HISTORY_TABLE}")
    assert stored.count() == figures.count() + 1 and stored.filter("new_rows = -1").isEmpty()


def test_timeline_equals_the_view_of_each_day(spark, tables):
    rows = H.profit_center_timeline(spark, tables).collect()
    by_code = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.PROFIT_CENTER_CD, r.VALID_FROM)):
        by_code[r.PROFIT_CENTER_CD].append(r)
    for stretches in by_code.values():
        for a, b in zip(stretches, stretches[1:]):
            assert a.VALID_TO < b.VALID_FROM
            assert tuple(a)[3:] != tuple(b)[3:] or a.VALID_TO + dt.timedelta(1) < b.VALID_FROM
    ends = Counter(d for r in rows for d in (r.VALID_FROM, r.VALID_TO))
    for day in [dt.date(2025, 1, 1), dt.date(9999, 12, 31), dt.date(1990, 1, 1), *(d for d, _ in ends.most_common(6))]:
        valid = {(r.PROFIT_CENTER_CD, r.PROFIT_CENTER_NAME, r.PARENT_PROFIT_CENTER) for r in rows if r.VALID_FROM <= day <= r.VALID_TO}
        assert valid == {tuple(r)[:3] for r in H.profit_centers_valid_on(spark, tables, day).collect()}
