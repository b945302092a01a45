"""The daily refresh: bronze rows are fully accounted for, reruns agree, tables carry their properties."""

from pyspark.sql import functions as F

from dimloom.plans import refresh as R
from dimloom.plans import silver as PS


def test_refresh_laws_and_rerun(spark, sf0001):
    first = {r.table_name: tuple(r)[1:] for r in R.daily_dimension_refresh(spark, sf0001).collect()}
    assert set(first) == {"z_date", "z_distch", "z_material", "z_prfcent", "z_prodgrp"}
    for bronze, silver, bad, dup in first.values():
        assert bronze == silver + bad + dup
    silver_before = sorted(tuple(r) for r in spark.table("silver.z_material").drop(
        "_silver_process_time", "_silver_pipeline_run_id").collect())
    second = {r.table_name: tuple(r)[1:] for r in R.daily_dimension_refresh(spark, sf0001).collect()}
    assert first == second
    silver_after = sorted(tuple(r) for r in spark.table("silver.z_material").drop(
        "_silver_process_time", "_silver_pipeline_run_id").collect())
    assert silver_before == silver_after
    props = dict(spark.sql("SHOW TBLPROPERTIES silver.z_material").collect())
    assert props["quality"] == "silver" and props["layer"] == "silver"
    q = spark.table(f"silver.{PS.QUARANTINE_TABLE}")
    assert q.filter(F.col("_quarantine_type").isNull()).count() == 0
    assert q.select("_silver_pipeline_run_id").distinct().count() == 1


def test_classification_ignores_partitioning_and_ansi(spark, odd):
    base = sorted(tuple(r) for r in PS.silver_reconciliation(spark, odd).collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in PS.silver_reconciliation(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
    assert all(r[-1] for r in base)
