"""Latest versions, the load-by-load merge, change history and snapshot diffs,
checked against brute force over the same rows in Python."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.operators.versions import MergeTarget, pick_latest
from dimloom.plans import material as M
from dimloom.session import scratch_path

from .oracle import duck

DATA = list(S.Z_MATERIAL.columns)
OTHERS = [c for c in DATA if c != "MATERIAL_ID"]


def _trim(v):
    return None if v is None else v.strip(" ")


def _date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def rows(odd):
    """Valid material rows of the odd tables, trimmed, as dicts."""
    con = duck(odd)
    cols = [c.lower() for c in DATA]
    out = []
    for r in con.execute(f"SELECT {', '.join(cols)}, _load_date, _source_file FROM z_material").fetchall():
        d = {c: _trim(v) for c, v in zip(DATA, r[: len(DATA)])}
        if not d["MATERIAL_ID"] or not d["MATERIAL_TYPE"]:
            continue
        d["CHANGED_DATE"] = _date(d["CHANGED_ON"])
        d["_load_date"], d["_source_file"] = r[len(DATA)], r[len(DATA) + 1]
        out.append(d)
    return out


def _asc(v):
    return (0, "") if v is None else (1, v)


def _winner(group):
    def key(d):
        return (
            (0,) if d["CHANGED_DATE"] is None else (1, d["CHANGED_DATE"].toordinal()),
            d["_load_date"].toordinal(), d["_source_file"],
        )
    best = max(key(d) for d in group)
    tied = [d for d in group if key(d) == best]
    return min(tied, key=lambda d: tuple(_asc(d[c]) for c in OTHERS))


def _latest(rows, upto=None):
    by = {}
    for d in rows:
        if upto is None or d["_load_date"] <= upto:
            by.setdefault(d["MATERIAL_ID"], []).append(d)
    return {k: _winner(g) for k, g in by.items()}


def _current(rows, upto=None):
    return {k: w for k, w in _latest(rows, upto).items() if w["DELETION_FLAG"] != "X"}


def _tuple(d):
    return tuple(d[c] for c in DATA + ["CHANGED_DATE"])


def test_latest_version(spark, odd, rows):
    got = {tuple(r) for r in M.material_latest_version(spark, odd).collect()}
    assert got == {_tuple(w) for w in _latest(rows).values()}


def test_merge_load_by_load_equals_batch_and_is_idempotent(spark, odd, rows):
    valid = M.valid_materials(spark, odd)
    loads = sorted(r[0] for r in valid.select("_load_date").distinct().collect())
    target = MergeTarget(spark, scratch_path(spark, "test-merge"), "MATERIAL_ID", DATA)
    for d in loads[:3]:
        target.merge(valid.filter(F.col("_load_date") == d))
    first = target.current()
    target.merge(valid.filter(F.col("_load_date") <= loads[2]))
    assert {tuple(r) for r in target.current().collect()} == {tuple(r) for r in first.collect()}
    target.merge(valid)
    got = {tuple(r) for r in M.not_deleted(target.current()).select(*DATA, "CHANGED_DATE").collect()}
    assert got == {_tuple(w) for w in _current(rows).values()}


def test_late_rows_of_a_merged_load_reach_the_target(spark, odd, rows):
    valid = M.valid_materials(spark, odd)
    early = valid.filter(F.crc32("MATERIAL_ID") % 2 == 0)
    where = scratch_path(spark, "test-late")
    first = MergeTarget(spark, where, "MATERIAL_ID", DATA).merge(early).count()
    target = MergeTarget(spark, where, "MATERIAL_ID", DATA)
    assert target.merge(valid).count() == len(_latest(rows)) > first
    versions = len(target._versions())
    target.merge(valid)
    assert len(target._versions()) == versions


def test_corrected_and_replaced_loads_reach_the_target(spark, odd):
    """Corrections keep the row count; a lost load takes its winners along."""
    valid = M.valid_materials(spark, odd)
    target = MergeTarget(spark, scratch_path(spark, "test-corrected"), "MATERIAL_ID", DATA)
    target.merge(valid, whole=True)
    last = valid.agg(F.max("_load_date")).first()[0]
    corrected = valid.withColumn("MATERIAL_DESC", F.when(F.col("_load_date") == last, "corrected").otherwise(F.col("MATERIAL_DESC")))
    for rows in (corrected, corrected.filter(F.col("_load_date") < last), valid.limit(0)):
        expected = {tuple(r) for r in pick_latest(rows, "MATERIAL_ID", DATA).select(*DATA, "CHANGED_DATE").collect()}
        assert {tuple(r) for r in target.merge(rows, whole=True).select(*DATA, "CHANGED_DATE").collect()} == expected
    target.merge(valid)
    with pytest.raises(ValueError):
        target.merge(corrected.filter(F.col("_load_date") == last))


def test_an_unreadable_record_of_merges_is_an_error(spark, odd):
    where = scratch_path(spark, "test-broken")
    target = MergeTarget(spark, where, "MATERIAL_ID", DATA)
    target.merge(M.valid_materials(spark, odd).limit(20))
    folder = target._last().removeprefix("file:") + "/merged"
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "wb") as f:
                f.write(b"deliberately broken for the test")
            with open(f"{folder}/.{name}.crc", "wb") as f:
                f.write(b"")
    with pytest.raises(Exception):
        target.merge(M.valid_materials(spark, odd))


def test_a_stopped_merge_is_done_again(spark, odd):
    where = scratch_path(spark, "test-stopped")
    target = MergeTarget(spark, where, "MATERIAL_ID", DATA)
    valid = M.valid_materials(spark, odd)
    valid.limit(5).write.parquet(f"{where}/versions/0000000001/target")
    assert target.current() is None
    assert target.merge(valid).count() == valid.select("MATERIAL_ID").distinct().count()


def test_snapshot_diff_matches_daily_snapshots(spark, odd, rows):
    got = {r.load_date: (r.added, r.changed, r.removed, r.total)
           for r in M.dimension_snapshot_diff(spark, odd).collect()}
    days = sorted(got)
    prev = {}
    for d in days:
        cur = _current(rows, d)
        added = len(cur.keys() - prev.keys())
        removed = len(prev.keys() - cur.keys())
        changed = sum(1 for k in cur.keys() & prev.keys() if _tuple(cur[k]) != _tuple(prev[k]))
        assert got[d] == (added, changed, removed, len(cur)), d
        prev = cur


def test_history_scd2(spark, odd, rows):
    attrs = M.HISTORY_ATTRIBUTES
    by = {}
    for d in rows:
        if d["CHANGED_DATE"] is not None:
            by.setdefault((d["MATERIAL_ID"], d["CHANGED_DATE"]), []).append(d)
    per_key = {}
    for (k, day), g in by.items():
        per_key.setdefault(k, []).append((day, _winner(g)))
    expected = set()
    for k, items in per_key.items():
        items.sort(key=lambda x: x[0])
        starts = [items[0]]
        for (_, prev), cur in zip(items, items[1:]):
            if tuple(prev[a] for a in attrs) != tuple(cur[1][a] for a in attrs):
                starts.append(cur)
        for i, (day, w) in enumerate(starts):
            to = starts[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(starts) else None
            expected.add((k, *[w[a] for a in attrs], day, to, to is None))
    got = {tuple(r) for r in M.material_history_scd2(spark, odd).collect()}
    assert got == expected
