"""The shared quarantine holds exactly the bad rows and the rejected duplicates, with lineage."""

from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.plans import reference_sql
from dimloom.plans import silver as PS

from .oracle import diff, duck

MATERIAL = list(S.Z_MATERIAL.columns) + list(S.LINEAGE_COLUMNS)


def test_quarantine_material_rows(spark, odd):
    q = PS.quarantine_table(spark, odd).filter(F.col("_source_bronze_table") == "z_material")
    con = duck(odd)
    bad = q.filter(F.col("_quarantine_type") == "BAD_RECORD").select(*MATERIAL, "_missing_required_cols")
    assert diff(bad, con, reference_sql("required_invalid")) is None
    dup = q.filter(F.col("_quarantine_type") == "DUPLICATE")
    assert dup.filter(F.col("_missing_required_cols").isNotNull()).count() == 0
    assert diff(dup.select(*MATERIAL), con, reference_sql("dedup_rejects")) is None
    assert q.columns == PS.quarantine_columns(S.DEFAULT_SPECS)


def test_quarantine_counts_match_summary(spark, sf001):
    q = PS.quarantine_table(spark, sf001)
    got = {(r[0], r[1], r[2]): r[3] for r in q.groupBy(
        "_source_bronze_table", "_quarantine_type", "_missing_required_cols").count().collect()}
    want = {(r.table_name, r.quarantine_type, r.missing_required_cols): r.rows
            for r in PS.quarantine_summary(spark, sf001).collect()}
    assert got == want
