"""Profit center and product hierarchy checks and walks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.functions.casts import cast_date_dotted
from dimloom.functions.text import is_present, trimmed_key
from dimloom.operators import graph as G
from dimloom.plans.material import node_descriptions
from dimloom.plans.silver import classify_from
from dimloom.sources.tables import read_table

# Code length of each product hierarchy level.
LEVEL_LENGTHS = {1: 5, 2: 10, 3: 18}


def _prfcent(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "z_prfcent")


def cast_date_dotted_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit center validity dates read from dd.MM.yyyy text; null for any other form."""
    b = _prfcent(spark, data_dir)
    return b.select(
        F.trim(F.col("profit_center_cd")).alias("PROFIT_CENTER_CD"),
        cast_date_dotted(F.trim(F.col("valid_from"))).alias("VALID_FROM"),
        cast_date_dotted(F.trim(F.col("valid_to"))).alias("VALID_TO"),
    )


def _validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed profit center rows that have a code, with ``_from`` and ``_to`` read from their texts."""
    rows = _prfcent(spark, data_dir).select(*[F.trim(F.col(c.lower())).alias(c) for c in S.Z_PRFCENT.columns], "_source_file")
    return rows.filter(is_present(F.col("PROFIT_CENTER_CD"))).withColumns({
        "_from": cast_date_dotted(F.col("VALID_FROM")),
        "_to": cast_date_dotted(F.col("VALID_TO")),
    })


def profit_centers_valid_on(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """The interval of each profit center that is valid on ``as_of``."""
    day = F.lit(as_of).cast("date")
    valid = _validity(spark, data_dir).filter((F.col("_from") <= day) & (day <= F.col("_to")))
    order = [F.col("_from").desc(), F.col("_source_file").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in S.Z_PRFCENT.columns if c != "PROFIT_CENTER_CD"]
    w = Window.partitionBy("PROFIT_CENTER_CD").orderBy(*order)
    best = valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return best.select("PROFIT_CENTER_CD", "PROFIT_CENTER_NAME", "PARENT_PROFIT_CENTER",
                       F.col("_from").alias("VALID_FROM"), F.col("_to").alias("VALID_TO"))


def profit_center_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every profit center: one row per stretch of days with the same attributes.

    On each day the version is the one that ``profit_centers_valid_on`` picks.  Rows are
    first reduced to the best one of each interval, however often it was delivered.  The
    days on which an interval starts or ends cut a center's time into pieces; each piece
    takes the best interval over it, and neighbouring pieces that agree become one stretch."""
    attributes = [c for c in S.Z_PRFCENT.columns if c not in ("PROFIT_CENTER_CD", "VALID_FROM", "VALID_TO")]
    rank = F.struct((-F.unix_date("_from")).alias("latest"), "_source_file", *[c for c in S.Z_PRFCENT.columns if c != "PROFIT_CENTER_CD"])
    intervals = (_validity(spark, data_dir).filter(F.col("_from") <= F.col("_to")).withColumn("rank", rank)
                 .groupBy("PROFIT_CENTER_CD", "_from", "_to").agg(F.min("rank").alias("rank")))
    cuts = intervals.select("PROFIT_CENTER_CD", F.explode(F.array("_from", F.date_add("_to", 1))).alias("first")).distinct()
    in_time = Window.partitionBy("PROFIT_CENTER_CD").orderBy("first")
    pieces = cuts.withColumn("last", F.date_sub(F.lead("first").over(in_time), 1)).withColumnRenamed("PROFIT_CENTER_CD", "code")
    over = (F.col("code") == F.col("PROFIT_CENTER_CD")) & (F.col("_from") <= F.col("first")) & (F.col("first") <= F.col("_to"))
    best = (pieces.join(intervals, over).groupBy("PROFIT_CENTER_CD", "first", "last").agg(F.min("rank").alias("rank"))
            .withColumn("version", F.struct(*[F.col(f"rank.{c}") for c in attributes])))
    goes_on = F.lag("version").over(in_time).eqNullSafe(F.col("version")) & (F.date_add(F.lag("last").over(in_time), 1) == F.col("first"))
    stretch = F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(in_time)
    return (best.withColumn("goes_on", goes_on).withColumn("stretch", stretch)
            .groupBy("PROFIT_CENTER_CD", "stretch").agg(F.min("first").alias("VALID_FROM"), F.max("last").alias("VALID_TO"), F.first("version").alias("version"))
            .select("PROFIT_CENTER_CD", "VALID_FROM", "VALID_TO", "version.*"))


def profit_center_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals that cannot be read, run backwards, or overlap another of the same center.

    Overlaps are found without pairing rows: the distinct readable intervals of a
    center are sorted by start, and an interval overlaps another exactly when it
    starts before the latest end seen so far or ends after the next one starts."""
    b = _prfcent(spark, data_dir)
    rows = b.select(
        trimmed_key(F.col("profit_center_cd")).alias("PROFIT_CENTER_CD"),
        F.trim(F.col("valid_from")).alias("valid_from_text"),
        F.trim(F.col("valid_to")).alias("valid_to_text"),
    ).filter(F.col("PROFIT_CENTER_CD").isNotNull()).withColumns({
        "_from": cast_date_dotted(F.col("valid_from_text")),
        "_to": cast_date_dotted(F.col("valid_to_text")),
    })
    good = rows.filter(F.col("_from").isNotNull() & F.col("_to").isNotNull() & (F.col("_to") >= F.col("_from")))
    intervals = good.select("PROFIT_CENTER_CD", "_from", "_to").distinct()
    w = Window.partitionBy("PROFIT_CENTER_CD").orderBy("_from", "_to")
    before = F.max("_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead("_from").over(w)
    flagged = intervals.select(
        "PROFIT_CENTER_CD", "_from", "_to",
        (F.coalesce(before >= F.col("_from"), F.lit(False)) | F.coalesce(after <= F.col("_to"), F.lit(False)))
        .alias("_overlap"),
    ).filter(F.col("_overlap"))
    issue = (
        F.when(F.col("_from").isNull() | F.col("_to").isNull(), F.lit("unparseable"))
        .when(F.col("_to") < F.col("_from"), F.lit("reversed"))
        .when(F.col("_overlap"), F.lit("overlap"))
    )
    return (
        rows.join(flagged, ["PROFIT_CENTER_CD", "_from", "_to"], "left")
        .select("PROFIT_CENTER_CD", "valid_from_text", "valid_to_text", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def _silver_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = classify_from(spark, data_dir, S.Z_PRFCENT).survivors()
    return kept.select(F.col("PROFIT_CENTER_CD").alias("node"), F.col("PARENT_PROFIT_CENTER").alias("parent"))


def profit_center_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver profit center's top node and depth, with broken and circular chains flagged."""
    walked = G.walk_to_root(_silver_nodes(spark, data_dir))
    return walked.select(F.col("node").alias("PROFIT_CENTER_CD"), F.col("root").alias("root_cd"), "depth", "status")


def profit_center_descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct children and all descendants of each silver profit center."""
    nodes = _silver_nodes(spark, data_dir)
    names = nodes.select(F.col("node").alias("parent"))
    edges = nodes.filter(is_present(F.col("parent"))).join(names, "parent").select(
        F.col("node").alias("child"), "parent")
    children = edges.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    pairs = G.ancestor_pairs(edges)
    desc = pairs.groupBy(F.col("ancestor").alias("node")).agg(F.count(F.lit(1)).alias("descendants"))
    return (
        nodes.select("node").join(children, "node", "left").join(desc, "node", "left")
        .select(F.col("node").alias("PROFIT_CENTER_CD"),
                F.coalesce("children", F.lit(0)).cast("long").alias("children"),
                F.coalesce("descendants", F.lit(0)).cast("long").alias("descendants"))
    )


def _prodgrp_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "z_prodgrp")
    return p.select(trimmed_key(F.col("product_group_hierarchy")).alias("code"),
                    F.trim(F.col("hierarchy_level")).alias("level")).filter(F.col("code").isNotNull())


def product_hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestor-descendant pairs of the product hierarchy, by code prefix."""
    codes = _prodgrp_codes(spark, data_dir).select("code").distinct()
    codes = codes.filter(F.length("code").isin(5, 10, 18))
    lvl1 = codes.filter(F.length("code") == 5).select(F.col("code").alias("ancestor_code"))
    lvl2 = codes.filter(F.length("code") == 10).select(F.col("code").alias("ancestor_code"))
    desc2 = codes.filter(F.length("code") == 10).select(F.col("code").alias("descendant_code"))
    desc3 = codes.filter(F.length("code") == 18).select(F.col("code").alias("descendant_code"))

    def pairs(anc: DataFrame, desc: DataFrame, n: int, distance: int) -> DataFrame:
        return desc.withColumn("ancestor_code", F.substring("descendant_code", 1, n)).join(
            anc, "ancestor_code").select("ancestor_code", "descendant_code", F.lit(distance).alias("distance"))

    return pairs(lvl1, desc2, 5, 1).unionByName(pairs(lvl2, desc3, 10, 1)).unionByName(pairs(lvl1, desc3, 5, 2))


def product_hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 18-character node with its level codes and English-preferred descriptions."""
    codes = _prodgrp_codes(spark, data_dir).select("code").distinct().filter(F.length("code") == 18)
    desc = node_descriptions(spark, data_dir)
    out = codes.select(
        F.col("code").alias("level3_code"),
        F.substring("code", 1, 10).alias("level2_code"),
        F.substring("code", 1, 5).alias("level1_code"),
    )
    for lvl in (1, 2, 3):
        d = desc.select(F.col("code").alias(f"level{lvl}_code"), F.col("description").alias(f"level{lvl}_desc"))
        out = out.join(d, f"level{lvl}_code", "left")
    return out.select("level3_code", "level2_code", "level1_code", "level1_desc", "level2_desc", "level3_desc")


def prodgrp_parent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with a bad length, a stated level that disagrees with the length, or a missing parent."""
    rows = _prodgrp_codes(spark, data_dir)
    n = F.length("code")
    expected = F.when(n == 5, "1").when(n == 10, "2").when(n == 18, "3")
    per_code = rows.groupBy("code").agg(
        F.max(F.when(F.coalesce(F.col("level"), F.lit("")) != expected, 1).otherwise(0)).alias("_mismatch"))
    codes = per_code.select("code", "_mismatch")
    parents = codes.select(F.col("code").alias("_parent"), F.lit(True).alias("_exists"))
    parent_of = F.when(n == 10, F.substring("code", 1, 5)).when(n == 18, F.substring("code", 1, 10))
    checked = codes.withColumn("_parent", parent_of).join(parents, "_parent", "left")
    valid_len = n.isin(5, 10, 18)
    issues = F.array(
        F.when(~valid_len, F.lit("bad_length")),
        F.when(valid_len & (F.col("_mismatch") == 1), F.lit("level_mismatch")),
        F.when(F.col("_parent").isNotNull() & F.col("_exists").isNull(), F.lit("missing_parent")),
    )
    return checked.select("code", F.explode(issues).alias("issue")).filter(F.col("issue").isNotNull())
