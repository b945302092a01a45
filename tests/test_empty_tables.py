"""Reports over tables without rows, and header lines with empty names.

The landing files below are made up for the tests."""

import pytest

from dimloom import spec as S
from dimloom.functions.names import NameCollisionError
from dimloom.plans import landing as land
from dimloom.plans import material, profiles
from tests.test_landing import ROOT, landing


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in [*(t.name for t in S.DEFAULT_SPECS), "landing_files"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").filter("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_empty_table_is_reported(spark, empty):
    names = sorted(t.name for t in S.DEFAULT_SPECS)
    keys = profiles.approx_distinct_keys(spark, empty).collect()
    assert sorted(r.table_name for r in keys) == names and {(r.rows, r.approx_keys) for r in keys} == {(0, 0)}
    bad = profiles.sampled_bad_share(spark, empty).collect()
    assert sorted(r.table_name for r in bad) == names and {(r.sampled_rows, r.estimated_bad_share) for r in bad} == {(0, None)}
    columns = profiles.column_profile(spark, empty).collect()
    assert {r.table_name for r in columns} == set(names) and "material_id" in {r.column_name for r in columns}
    assert {tuple(r)[2:] for r in columns} == {(0, 0, 0, 0)}


def test_no_material_still_has_a_grand_total(spark, empty):
    assert [tuple(r) for r in material.materials_per_hierarchy_node(spark, empty).collect()] == [(0, None, 0)]


@pytest.fixture(scope="module")
def unnamed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("unnamed"))
    landing(spark, [
        (f"{ROOT}/z_distch/a.csv", "code,,name\n1,2,3\n"),
        (f"{ROOT}/z_distch/b.csv", 'name;code;""\r\n1;2;3\n'),
        (f"{ROOT}/z_distch/c.csv", "code,name\n1,2\n"),
        (f"{ROOT}/z_distch/d.csv", "code,name,\n1,2,3\n"),
    ]).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def test_empty_header_names_count(spark, unnamed):
    got = {(tuple(r.header_names), r.files) for r in land.header_consistency(spark, unnamed).collect()}
    assert got == {(("", "code", "name"), 3), (("code", "name"), 1)}


def test_empty_header_names_fail_the_standardized_names(spark, unnamed):
    with pytest.raises(NameCollisionError, match="z_distch"):
        land.header_standardize(spark, unnamed)
