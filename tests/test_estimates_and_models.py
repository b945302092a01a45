"""Approximate queries stay within their stated error; learned checks reach their quality bar."""

import itertools
import math
import random
import time

import pytest
from dimloom.plans import material as M
from dimloom.plans import profiles as P
from dimloom.plans import trips as T

from .oracle import duck


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    con = duck(sf001)
    got = {r.table_name: (r.rows, r.approx_keys) for r in P.approx_distinct_keys(spark, sf001).collect()}
    for table, key in [("z_date", "id_date"), ("z_distch", "distribution_channel_cd"), ("z_material", "material_id"),
                       ("z_prfcent", "profit_center_cd"), ("z_prodgrp", "product_group_hierarchy")]:
        rows, exact = con.execute(
            f"SELECT count(*), count(DISTINCT CASE WHEN trim({key}, ' ') <> '' THEN trim({key}, ' ') END) "
            f"FROM {table}").fetchall()[0]
        assert got[table][0] == rows
        assert abs(got[table][1] - exact) <= 0.05 * exact


def test_approx_materials_per_day(spark, sf001):
    con = duck(sf001)
    exact = dict((d, (n, k)) for d, n, k in con.execute(
        "SELECT _load_date, count(*), count(DISTINCT CASE WHEN trim(material_id, ' ') <> '' "
        "THEN trim(material_id, ' ') END) FROM z_material GROUP BY 1").fetchall())
    for r in M.approx_distinct_materials_per_day(spark, sf001).collect():
        n, k = exact[r.load_date]
        assert r.rows == n and abs(r.approx_materials - k) <= 0.05 * k


def test_heavy_keys_bounds(spark, odd):
    con = duck(odd)
    counts = dict(con.execute("SELECT trim(material_id, ' '), count(*) FROM z_material "
                              "WHERE coalesce(trim(material_id, ' '), '') <> '' GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.MATERIAL_ID: r.estimated_rows for r in M.approx_heavy_keys(spark, odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_fare_quantiles_positions(spark, odd):
    fares = {}
    for z, f in duck(odd).execute("SELECT pickup_zip, fare_amount FROM trips WHERE pickup_zip IS NOT NULL "
                                  "AND fare_amount IS NOT NULL").fetchall():
        fares.setdefault(z, []).append(f)
    for r in T.approx_fare_quantiles(spark, odd).collect():
        vals = sorted(fares[r.pickup_zip])
        n = len(vals)
        assert r.trips == n
        for q, v in ((0.5, r.median_fare), (0.9, r.p90_fare)):
            target, slack = math.ceil(q * n), max(1, math.ceil(0.01 * n))
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - target) <= slack for p in positions)


def test_sampled_bad_share_bound(spark, sf001):
    exact = {r.table_name: r for r in P.sampled_bad_share(spark, sf001, whole_below=10**12).collect()}
    for r in P.sampled_bad_share(spark, sf001, whole_below=1000, seed=11).collect():
        p = exact[r.table_name].estimated_bad_share
        assert abs(r.estimated_bad_share - p) <= 4 * math.sqrt(p * (1 - p) / r.sampled_rows) + 0.001
