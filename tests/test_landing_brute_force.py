"""Landing reports and the bronze load against a plain-Python parse of the same files."""

import csv
import io
import re

import pytest

from dimloom.plans import landing as PL

from .oracle import duck, spark_rows

FOLDERS = ("z_date", "z_distch", "z_material", "z_prfcent", "z_prodgrp")


def _loadable(con):
    rows = con.execute("SELECT path, folder, file_name, size_bytes, modified_at, content FROM landing_files").fetchall()
    out = []
    for path, folder, name, size, modified, content in rows:
        if folder in FOLDERS and path == f"/landing/dim/{folder}/{name}" and name.lower().endswith(".csv") \
                and not name.startswith(("_", ".")) and size > 0:
            out.append((path, folder, modified, content))
    return out


def _delimiter(content):
    sample = content.encode("utf-8")[:4096]
    counts = [sample.count(d.encode()) for d in (",", ";", "|", "\t")]
    return (",", ";", "|", "\t")[counts.index(max(counts))]


def _records(content):
    text = content[1:] if content.startswith("﻿") else content
    d = _delimiter(content)
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=d, quotechar='"', doublequote=True))
    return d, rows[0], [r for r in rows[1:] if r]


def _bronze_name(raw):
    return re.sub(r"[^a-z0-9]+", "_", raw.lower()).strip("_")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, _loadable(duck(path))


def test_bronze_material_rows(spark, landing):
    path, files = landing
    expected = []
    cols = ["material_id", "material_type", "material_desc", "material_group", "base_uom", "product_hierarchy",
            "net_price", "gross_weight", "created_on", "changed_on", "deletion_flag", "division"]
    for p, folder, _, content in files:
        if folder != "z_material":
            continue
        d, header, recs = _records(content)
        names = [_bronze_name(h) for h in header]
        for r in recs:
            values = dict(zip(names, r))
            expected.append(tuple((values.get(c) if values.get(c) != "" else None) for c in cols) + (p, d))
    got = PL.bronze_ingest_material(spark, path).select(*cols, "_source_file", "_delimiter_used")
    assert spark_rows(got) == sorted(expected, key=lambda row: tuple((x is None, str(x)) for x in row))


def test_daily_volume_and_headers(spark, landing):
    path, files = landing
    vol, sets, names = {}, {}, {}
    for p, folder, modified, content in files:
        _, header, recs = _records(content)
        day = modified.astimezone(__import__("datetime").timezone.utc).date()
        f, b, r = vol.get((folder, day), (0, 0, 0))
        vol[(folder, day)] = (f + 1, b + len(content.encode("utf-8")), r + len(recs))
        key = (folder, tuple(sorted(set(header))))
        sets[key] = sets.get(key, 0) + 1
        for h in set(header):
            names[(folder, h)] = names.get((folder, h), 0) + 1
    got = {(r.folder, r.arrival_date): (r.files, r.bytes, r.records)
           for r in PL.daily_delivery_volume(spark, path).collect()}
    assert got == vol
    got_sets = {(r.folder, tuple(r.header_names)): r.files for r in PL.header_consistency(spark, path).collect()}
    assert got_sets == sets
    got_names = {(r.folder, r.raw_name): r.file_count for r in PL.header_standardize(spark, path).collect()}
    assert got_names == names
