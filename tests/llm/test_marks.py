"""Dropping chosen rows through the filter equals dropping them by a plain comparison."""

import random

from pyspark.sql import functions as F

from dimloom.llm.marks import chosen_marks, passes, without


def test_without(spark):
    rng = random.Random(1)
    keys = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(3_000)] + [0, -1, (1 << 63) - 1, -(1 << 63)]
    rows = spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], "mark long, text string")
    dropped = rows.filter(F.col("text").cast("int") % 3 == 0).select("mark")
    assert sorted(int(r.text) for r in without(rows, dropped, "mark").collect()) == [i for i in range(len(keys)) if i % 3]
    assert without(rows, dropped.limit(0), "mark").count() == len(keys)
    bits = chosen_marks(dropped, "mark")
    assert passes(bits, dropped.toArrow()["mark"].to_numpy()).all()
    assert passes(bits, rows.filter(F.col("text").cast("int") % 3 == 1).toArrow()["mark"].to_numpy()).sum() < 5
