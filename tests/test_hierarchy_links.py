"""Profit center walks and material link components on real tables, against Python."""

import re

from dimloom.plans import hierarchy as H

from .oracle import duck
from .test_graph import brute_descendants, brute_walk


def _silver_prfcent(path):
    con = duck(path)
    sql = """
      SELECT trim(profit_center_cd, ' '), trim(parent_profit_center, ' ') FROM z_prfcent
      WHERE coalesce(trim(profit_center_cd, ' '), '') <> ''
      QUALIFY row_number() OVER (PARTITION BY trim(profit_center_cd, ' ') ORDER BY _source_file,
        trim(controlling_area, ' ') NULLS FIRST, trim(profit_center_name, ' ') NULLS FIRST,
        trim(parent_profit_center, ' ') NULLS FIRST, trim(valid_from, ' ') NULLS FIRST,
        trim(valid_to, ' ') NULLS FIRST, trim(company_code, ' ') NULLS FIRST, trim(segment, ' ') NULLS FIRST,
        trim(person_responsible, ' ') NULLS FIRST) = 1"""
    return dict(con.execute(sql).fetchall())


def test_profit_center_paths_and_descendants(spark, odd):
    graph = _silver_prfcent(odd)
    got = {r[0]: (r[1], r[2], r[3]) for r in H.profit_center_hierarchy_paths(spark, odd).collect()}
    assert got == {n: brute_walk(graph, n) for n in graph}
    desc = brute_descendants(graph)
    kids = {}
    for c, p in graph.items():
        if p and p in graph:
            kids[p] = kids.get(p, 0) + 1
    got = {r[0]: (r[1], r[2]) for r in H.profit_center_descendant_counts(spark, odd).collect()}
    assert got == {n: (kids.get(n, 0), len(desc[n])) for n in graph}
