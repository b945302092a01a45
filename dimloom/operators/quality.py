"""Preparation and classification of dimension rows.

``prepare`` renames, trims and casts a bronze table and marks each row with the
required columns it fails.  ``survivors`` keeps one row per business key and
``duplicates`` returns the other valid rows.  Together with the invalid rows they
partition the input exactly.

Scale notes.  A single key may hold a large share of all rows (a placeholder
material re-sent in every delivery).  ``survivors`` filters ``row_number() == 1``,
which Catalyst plans as a partial WindowGroupLimit before the shuffle, so each map
task sends at most one row per key.  ``duplicates`` never ranks the big side: it
anti-joins the valid rows with the survivors on the row identity, which is unique,
so the shuffle spreads a hot key evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom import spec as S
from dimloom.functions.casts import cast_by_rule
from dimloom.functions.names import check_unique, standard_column_name
from dimloom.functions.text import is_blank

# Hidden columns that identify a physical row; see ``sources.tables.with_row_id``.
ROW_ID_COLUMNS = ("_row_file", "_row_index")
VALID = "_valid"
MISSING = "_missing_required_cols"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def is_system_column(name: str) -> bool:
    """System columns (lineage, audit, tags, row identity) start with '_'."""
    return name.startswith("_")


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not is_system_column(c)]


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename data columns to standardized names; system columns keep theirs.

    Raises when two names collide or one standardizes to ''."""
    mapping = {c: standard_column_name(c) for c in data_columns(df)}
    check_unique(mapping)
    names = [mapping.get(c, c) for c in df.columns]
    return df.toDF(*names)


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim spaces at both ends of every string data column (or the given ones)."""
    targets = set(columns) if columns is not None else set(data_columns(df))
    out = []
    for f in df.schema.fields:
        if f.name in targets and isinstance(f.dataType, T.StringType):
            out.append(F.trim(_q(f.name)).alias(f.name))
        else:
            out.append(_q(f.name))
    return df.select(*out)


def drop_system_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop every column starting with '_' except those listed."""
    return df.drop(*[c for c in df.columns if is_system_column(c) and c not in keep])


def resolve_required(columns: Sequence[str], required: Sequence[str], on_missing: str = "raise") -> list[str]:
    """Required columns present in ``columns``; an absent one raises unless ``on_missing='ignore'``."""
    absent = [c for c in required if c not in columns]
    if absent and on_missing == "raise":
        raise ValueError(f"required columns {absent} are not in the table (columns: {list(columns)})")
    return [c for c in required if c in columns]


def missing_required_expr(required: Sequence[str]) -> Column:
    """The failing required columns in rule order, joined by ','; '' when none fails."""
    if not required:
        return F.lit("")
    return F.concat_ws(",", *[F.when(is_blank(_q(c)), F.lit(c)) for c in required])


def required_predicate(required: Sequence[str]) -> Column:
    """True when every required column is neither null nor ''.  Never null."""
    p = F.lit(True)
    for c in required:
        p = p & ~is_blank(_q(c))
    return p


def split_required(df: DataFrame, required: Sequence[str], on_missing: str = "raise"):
    """(valid, invalid): rows passing and failing the required check."""
    req = resolve_required(df.columns, required, on_missing)
    p = required_predicate(req)
    return df.filter(p), df.filter(~p)


def prepare(bronze: DataFrame, table: S.TableSpec, on_missing: str = "raise") -> DataFrame:
    """Rename, trim and cast a bronze table, then mark the required columns each row fails.

    Adds ``_missing_required_cols`` ('' for a valid row) and ``_valid``.  Step
    order matters: trimming precedes the checks, so '  ' is blank, and casting
    precedes them, so a value that does not cast counts as missing.  Declared
    columns come first in spec order (absent ones as null text), then any others,
    then the system columns.  The whole preparation is one projection."""
    fields = bronze.schema.fields
    data = [f for f in fields if not is_system_column(f.name)]
    mapping = {f.name: standard_column_name(f.name) for f in data}
    check_unique(mapping)
    exprs: dict[str, Column] = {}
    for f in data:
        c = _q(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.trim(c)
        std = mapping[f.name]
        if std in table.casts:
            c = cast_by_rule(c, table.casts[std], f.dataType)
        exprs[std] = c
    ordered = list(table.columns) + [n for n in exprs if n not in table.columns]
    req = resolve_required(ordered, table.required, on_missing)
    cols = [(exprs[n] if n in exprs else F.lit(None).cast("string")).alias(n) for n in ordered]
    cols += [_q(f.name) for f in fields if is_system_column(f.name)]
    return bronze.select(*cols).withColumns({
        MISSING: missing_required_expr(req),
        VALID: required_predicate(req),
    })


def survivor_order(columns: Sequence[str], table: S.TableSpec) -> list[Column]:
    """Total order that picks a key's survivor.

    The caller's ``order_by`` first, then the least ``_source_file``, then the least
    other data columns in declared order (nulls first), then the earliest load and
    ingestion, then the physical row identity, which makes the order total."""
    present = list(columns)
    cols: list[str] = list(table.order_by)
    if "_source_file" in present and "_source_file" not in cols:
        cols.append("_source_file")
    for c in present:
        if not is_system_column(c) and c not in table.keys and c not in cols:
            cols.append(c)
    for c in ("_load_date", "_ingestion_time") + ROW_ID_COLUMNS:
        if c in present and c not in cols:
            cols.append(c)
    return [_q(c).asc_nulls_first() for c in cols]


def survivors(valid: DataFrame, table: S.TableSpec, order: Sequence[Column] | None = None) -> DataFrame:
    """One row per business key: the least row by ``survivor_order``.

    With no key, every distinct combination of data columns is a key."""
    columns = valid.columns
    keys = list(table.keys) or [c for c in columns if not is_system_column(c)]
    order = list(order) if order is not None else survivor_order(columns, table)
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(*order)
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def duplicates(valid: DataFrame, kept: DataFrame) -> DataFrame:
    """Valid rows that are not their key's survivor (anti-join on row identity)."""
    ids = kept.select(*ROW_ID_COLUMNS)
    return valid.join(ids, on=list(ROW_ID_COLUMNS), how="left_anti").select(*[_q(c) for c in valid.columns])


def tag_bad_records(bad: DataFrame, table_name: str, run: S.RunContext) -> DataFrame:
    return bad.withColumns({
        "_quarantine_time": F.lit(run.as_of).cast("timestamp"),
        "_quarantine_type": F.lit(S.BAD_RECORD),
        "_quarantine_reason": F.lit(S.BAD_RECORD_REASON),
        "_missing_required_cols": F.col(MISSING),
        "_silver_pipeline_run_id": F.lit(run.run_id),
        "_source_bronze_table": F.lit(table_name),
    })


def tag_duplicates(dups: DataFrame, table_name: str, run: S.RunContext) -> DataFrame:
    return dups.withColumns({
        "_quarantine_time": F.lit(run.as_of).cast("timestamp"),
        "_quarantine_type": F.lit(S.DUPLICATE),
        "_quarantine_reason": F.lit(S.DUPLICATE_REASON),
        "_missing_required_cols": F.lit(None).cast("string"),
        "_silver_pipeline_run_id": F.lit(run.run_id),
        "_source_bronze_table": F.lit(table_name),
    })


def audit_columns(df: DataFrame, table_name: str, run: S.RunContext) -> DataFrame:
    return df.withColumns({
        "_silver_process_time": F.lit(run.as_of).cast("timestamp"),
        "_silver_pipeline_run_id": F.lit(run.run_id),
        "_source_bronze_table": F.lit(table_name),
    })


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in all columns collapse to one (null equals null)."""
    return df.dropDuplicates()
