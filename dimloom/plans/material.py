"""Material master analyses: casts, format checks, versions, history, links and rollups.

All of them start from bronze ``z_material`` renamed and trimmed as the silver
build does; "valid" rows have a material ID and a type.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom import spec as S
from dimloom.functions.casts import cast_date_iso, cast_decimal, cast_generic
from dimloom.functions.text import is_present, trimmed_key
from dimloom.operators import graph as G
from dimloom.operators.versions import MergeTarget, change_events, latest_order, pick_latest
from dimloom.plans.silver import classify_from
from dimloom.session import state_path
from dimloom.sources.tables import read_table

# The material types the business knows.
KNOWN_MATERIAL_TYPES = ("FERT", "HALB", "ROH", "HAWA", "VERP", "DIEN", "ERSA")

DATA_COLS = list(S.Z_MATERIAL.columns)
KEY = "MATERIAL_ID"
HISTORY_ATTRIBUTES = [
    "MATERIAL_TYPE", "MATERIAL_DESC", "MATERIAL_GROUP", "BASE_UOM", "PRODUCT_HIERARCHY",
    "NET_PRICE", "GROSS_WEIGHT", "DELETION_FLAG", "DIVISION",
]


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "z_material")


def valid_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid material rows, renamed and trimmed, with CHANGED_DATE parsed from CHANGED_ON."""
    c = classify_from(spark, data_dir, S.Z_MATERIAL)
    return c.valid.withColumn("CHANGED_DATE", cast_date_iso(F.col("CHANGED_ON")))


def silver_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver survivors of the material table (data columns and lineage)."""
    return classify_from(spark, data_dir, S.Z_MATERIAL).survivors()


# ---------------------------------------------------------------------------
# Casts and format checks
# ---------------------------------------------------------------------------

def cast_decimal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material price text as decimal(12,2); null when not a plain number or too large."""
    b = _bronze(spark, data_dir)
    text = F.trim(F.col("net_price"))
    return b.select(
        F.trim(F.col("material_id")).alias("MATERIAL_ID"),
        text.alias("NET_PRICE_TEXT"),
        cast_decimal(text, 12, 2).alias("NET_PRICE"),
    )


def cast_generic_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross weight text cast by the rule ``double``; null for text that is not a number."""
    b = _bronze(spark, data_dir)
    return b.select(
        F.trim(F.col("material_id")).alias("MATERIAL_ID"),
        cast_generic(F.trim(F.col("gross_weight")), "double").alias("GROSS_WEIGHT"),
    )


# Price formats, tested in this order; the first that fits names the class.
PRICE_CLASSES = (
    ("plain", r"^[0-9]{1,10}(\.[0-9]{1,2})?\z"),
    ("negative", r"^-[0-9]{1,10}(\.[0-9]{1,2})?\z"),
    ("overflow", r"^[0-9]{11,}(\.[0-9]+)?\z"),
    ("excess_scale", r"^[0-9]+\.[0-9]{3,}\z"),
    ("decimal_comma", r"^[0-9]+,[0-9]{1,2}\z"),
    ("thousands", r"^[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"),
)


def price_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per price format class, with the least example of each."""
    v = F.trim(F.col("net_price"))
    cls = F.when(v.isNull(), F.lit("missing")).when(v == "", F.lit("blank"))
    for name, pattern in PRICE_CLASSES:
        cls = cls.when(v.rlike(pattern), F.lit(name))
    cls = cls.otherwise(F.lit("other"))
    return (
        _bronze(spark, data_dir).select(cls.alias("price_class"), v.alias("v"))
        .groupBy("price_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("v").alias("example"))
    )


def material_type_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered material type values, their frequency and whether they normalize to a known type."""
    v = F.trim(F.col("material_type"))
    per = _bronze(spark, data_dir).groupBy(v.alias("type_value")).agg(F.count(F.lit(1)).alias("rows"))
    norm = F.when(F.col("type_value").isNotNull() & (F.col("type_value") != ""), F.upper("type_value"))
    return per.select(
        "type_value", "rows", norm.alias("normalized"),
        F.coalesce(norm.isin(list(KNOWN_MATERIAL_TYPES)), F.lit(False)).alias("known"),
    )


def normalized_id(c):
    """ID upper-cased without leading zeros; '0' when nothing is left."""
    stripped = F.regexp_replace(F.upper(c), "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def key_variant_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material IDs that differ only in leading zeros or letter case."""
    ident = trimmed_key(F.col("material_id"))
    per_id = (
        _bronze(spark, data_dir).select(ident.alias("id")).filter(F.col("id").isNotNull())
        .groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized_id", normalized_id(F.col("id")))
    )
    return (
        per_id.groupBy("normalized_id")
        .agg(F.array_sort(F.collect_list("id")).alias("variants"), F.sum("n").cast("long").alias("rows"))
        .filter(F.size("variants") > 1)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs delivered several times, and whether the deliveries disagree in any attribute."""
    v = classify_from(spark, data_dir, S.Z_MATERIAL).valid
    others = [F.col(c) for c in DATA_COLS if c != KEY]
    per_version = v.groupBy(F.col(KEY), *others).agg(F.count(F.lit(1)).alias("n"))
    versions = per_version.groupBy(KEY).agg(F.sum("n").cast("long").alias("rows"),
                                            F.count(F.lit(1)).alias("versions"))
    files = (
        v.groupBy(KEY, "_source_file").agg(F.lit(1).alias("_one"))
        .groupBy(KEY).agg(F.count(F.lit(1)).alias("files"))
    )
    return (
        versions.filter(F.col("rows") > 1).join(files, KEY)
        .select(KEY, "rows", "versions", "files", (F.col("versions") > 1).alias("conflicting"))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Material IDs holding at least ``share`` of the rows that have an ID.

    Counts are exact: a grouped count with map-side combining costs one shuffle of
    (id, partial count) pairs, and a hot ID collapses before the shuffle."""
    ident = trimmed_key(F.col("material_id"))
    ids = _bronze(spark, data_dir).select(ident.alias("MATERIAL_ID")).filter(F.col("MATERIAL_ID").isNotNull())
    n = ids.count()
    counts = ids.groupBy("MATERIAL_ID").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.filter(F.col("estimated_rows") >= F.lit(share * n))


def approx_distinct_materials_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct material IDs per daily load."""
    ident = trimmed_key(F.col("material_id"))
    return _bronze(spark, data_dir).groupBy(F.col("_load_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(ident, rsd).alias("approx_materials"),
    )


# ---------------------------------------------------------------------------
# Versions, merge, history
# ---------------------------------------------------------------------------

OUT_VERSION_COLS = DATA_COLS + ["CHANGED_DATE"]


def material_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material ID the most recently changed delivered version."""
    return pick_latest(valid_materials(spark, data_dir), KEY, DATA_COLS).select(*OUT_VERSION_COLS)


def not_deleted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("DELETION_FLAG").isNull() | (F.col("DELETION_FLAG") != "X"))


def merge_material_loads(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Bring the target under ``state_dir`` to the state of bronze z_material, which holds every load.

    Returns the current materials (deletion-flagged winners removed)."""
    target = MergeTarget(spark, state_dir, KEY, DATA_COLS)
    merged = target.merge(valid_materials(spark, data_dir), whole=True)
    if merged is None:
        return spark.createDataFrame([], valid_materials(spark, data_dir).select(*OUT_VERSION_COLS).schema)
    return not_deleted(merged).select(*OUT_VERSION_COLS)


def material_current_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current material table after merging every daily load.

    The target belongs to the source folder and is kept between runs, so a rerun merges
    only loads that are new or have changed."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return merge_material_loads(spark, data_dir, state_path(spark, f"material_current/{source}"))


def material_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each material's distinct versions, current version marked."""
    v = valid_materials(spark, data_dir).filter(F.col("CHANGED_DATE").isNotNull())
    per_day = pick_latest(v, KEY, DATA_COLS, partition=["CHANGED_DATE"])
    w = Window.partitionBy(KEY).orderBy("CHANGED_DATE")
    same = F.lit(True)
    for c in HISTORY_ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(KEY).over(w).isNull()
    starts = per_day.withColumn("_new", first | ~same).filter(F.col("_new"))
    nxt = F.lead("CHANGED_DATE").over(w)
    return starts.select(
        KEY, *HISTORY_ATTRIBUTES,
        F.col("CHANGED_DATE").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def material_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct materials and rows changed per month and material type."""
    v = valid_materials(spark, data_dir).filter(F.col("CHANGED_DATE").isNotNull())
    return v.groupBy(
        F.trunc("CHANGED_DATE", "month").alias("month"), F.upper("MATERIAL_TYPE").alias("material_type")
    ).agg(F.count_distinct(KEY).alias("materials"), F.count(F.lit(1)).alias("rows"))


def dimension_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: materials the merge added, changed and removed, and the total after it.

    Instead of rebuilding the snapshot of every day, each key is reduced to its best
    row per load (map-side), the running winner over loads is taken per key (at most
    one row per load per key), and only the loads where a key's state changes are
    counted."""
    v = valid_materials(spark, data_dir)
    per_load = pick_latest(v, KEY, DATA_COLS, partition=["_load_date"])
    order = latest_order(DATA_COLS, KEY)
    ranked = per_load.withColumn("_r", F.row_number().over(Window.partitionBy(KEY).orderBy(*order)))
    run = Window.partitionBy(KEY).orderBy("_load_date").rowsBetween(Window.unboundedPreceding, 0)
    best = F.min(F.struct(F.col("_r"), *[F.col(c) for c in OUT_VERSION_COLS])).over(run)
    running = ranked.select(KEY, "_load_date", best.alias("_w")).select(
        KEY, "_load_date", *[F.col(f"_w.{c}").alias(c) for c in OUT_VERSION_COLS if c != KEY])
    deleted = F.coalesce(F.col("DELETION_FLAG") == "X", F.lit(False))
    ev = change_events(running, KEY, [c for c in OUT_VERSION_COLS if c != KEY], deleted)
    per_day = ev.groupBy("_load_date").agg(
        F.count(F.when(F.col("_present") & ~F.col("_was_present"), 1)).alias("added"),
        F.count(F.when(F.col("_present") & F.col("_was_present") & ~F.col("_same"), 1)).alias("changed"),
        F.count(F.when(~F.col("_present") & F.col("_was_present"), 1)).alias("removed"),
    )
    days = _bronze(spark, data_dir).select("_load_date").distinct()
    out = days.join(per_day, "_load_date", "left").fillna(0, ["added", "changed", "removed"])
    # One row per load day reaches this running total, so a single ordered window is cheap.
    total = F.sum(F.col("added") - F.col("removed")).over(
        Window.orderBy("_load_date").rowsBetween(Window.unboundedPreceding, 0))
    return out.select(
        F.col("_load_date").alias("load_date"),
        F.col("added").cast("long"), F.col("changed").cast("long"), F.col("removed").cast("long"),
        total.cast("long").alias("total"),
    )


# ---------------------------------------------------------------------------
# Links and the product hierarchy
# ---------------------------------------------------------------------------

def normalized_description(c):
    return F.trim(F.regexp_replace(F.lower(c), "[ \t\r\n]+", " "))


def material_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver materials grouped into components linked by equal descriptions or ID variants."""
    m = silver_materials(spark, data_dir).select(KEY, "MATERIAL_DESC", "MATERIAL_TYPE")
    desc = normalized_description(F.col("MATERIAL_DESC"))
    by_desc = m.select(
        F.col(KEY).alias("member"),
        F.when(F.coalesce(desc, F.lit("")) != "",
               F.concat(F.lit("D\u0001"), desc, F.lit("\u0001"), F.coalesce(F.upper("MATERIAL_TYPE"), F.lit("")))
               ).alias("group"),
    ).filter(F.col("group").isNotNull())
    by_id = m.select(F.col(KEY).alias("member"), F.concat(F.lit("I\u0001"), normalized_id(F.col(KEY))).alias("group"))
    comp = G.connected_components(by_desc.unionByName(by_id))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("member").alias(KEY), F.col("component").alias("component_id"), "component_size")


def node_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product hierarchy code: the least English description, else the least of any language."""
    p = read_table(spark, data_dir, "z_prodgrp")
    code = trimmed_key(F.col("product_group_hierarchy"))
    d = F.trim(F.col("description"))
    en = F.upper(F.trim(F.col("language"))) == "EN"
    return (
        p.select(code.alias("code"), d.alias("d"), en.alias("en"))
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.coalesce(F.min(F.when(F.col("en"), F.col("d"))), F.min("d")).alias("description"))
    )


def material_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver materials with their three hierarchy level codes and English-preferred descriptions."""
    m = silver_materials(spark, data_dir)
    ph = F.col("PRODUCT_HIERARCHY")
    has = is_present(ph)
    base = m.select(
        KEY, "MATERIAL_TYPE", "MATERIAL_DESC",
        F.when(has, F.substring(ph, 1, 5)).alias("level1_code"),
        F.when(has, F.substring(ph, 1, 10)).alias("level2_code"),
        F.when(has, ph).alias("level3_code"),
    )
    desc = node_descriptions(spark, data_dir)
    out = base
    for lvl in (1, 2, 3):
        d = desc.select(F.col("code").alias(f"level{lvl}_code"), F.col("description").alias(f"level{lvl}_desc"))
        out = out.join(d, f"level{lvl}_code", "left")
    return out.select(KEY, "MATERIAL_TYPE", "MATERIAL_DESC", "level1_code", "level1_desc",
                      "level2_code", "level2_desc", "level3_code", "level3_desc")


def materials_per_hierarchy_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver material counts per level-1, level-2 and level-3 node, plus a grand total (level 0)."""
    m = silver_materials(spark, data_dir).select("PRODUCT_HIERARCHY")
    ph = F.col("PRODUCT_HIERARCHY")
    nodes = m.filter(F.length(ph) == 18).select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("level"), F.substring(ph, 1, 5).alias("node_code")),
            F.struct(F.lit(2).alias("level"), F.substring(ph, 1, 10).alias("node_code")),
            F.struct(F.lit(3).alias("level"), ph.alias("node_code")),
        )).alias("n")
    ).select("n.level", "n.node_code")
    per_node = nodes.groupBy("level", "node_code").agg(F.count(F.lit(1)).alias("materials"))
    total = m.agg(F.count(F.lit(1)).alias("materials")).select(
        F.lit(0).alias("level"), F.lit(None).cast("string").alias("node_code"), "materials")
    return per_node.unionByName(total)


def hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver materials whose product hierarchy code exists in no product hierarchy row."""
    m = silver_materials(spark, data_dir).select(KEY, "PRODUCT_HIERARCHY").filter(is_present(F.col("PRODUCT_HIERARCHY")))
    known = (
        read_table(spark, data_dir, "z_prodgrp")
        .select(trimmed_key(F.col("product_group_hierarchy")).alias("PRODUCT_HIERARCHY"))
        .filter(F.col("PRODUCT_HIERARCHY").isNotNull())
        .distinct()
    )
    return m.join(known, "PRODUCT_HIERARCHY", "left_anti").select(KEY, "PRODUCT_HIERARCHY")
