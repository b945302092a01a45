"""Picking the current version of a keyed row, merging loads, and change history.

The winner of a key is the row with the latest change date (null oldest), then
the latest load, then the greatest source file, then the least other columns.
This is a total order, so the winner of a set of rows does not depend on the order
the rows arrive in, and merging loads one by one gives the same target as merging
them all at once.  ``row_number() == 1`` is planned with a partial WindowGroupLimit
before the shuffle, so a key holding a large share of rows is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.operators.quality import ROW_ID_COLUMNS


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_order(data_cols: Sequence[str], key: str, date_col: str = "CHANGED_DATE") -> list[Column]:
    order = [
        _q(date_col).desc_nulls_last(),
        F.col("_load_date").desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
    ]
    order += [_q(c).asc_nulls_first() for c in data_cols if c != key]
    return order


def pick_latest(df: DataFrame, key: str, data_cols: Sequence[str], date_col: str = "CHANGED_DATE",
                partition: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` (and ``partition`` columns): the latest version."""
    order = latest_order(data_cols, key, date_col)
    order += [F.col(c).asc_nulls_first() for c in ROW_ID_COLUMNS if c in df.columns]
    w = Window.partitionBy(_q(key), *[_q(p) for p in partition]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


class MergeTarget:
    """A keyed target table kept under a state folder, merged one batch of loads at a time.

    The folder holds numbered versions.  Each has ``target`` (the winners, including
    deletion-flagged ones, so that an older version arriving later cannot bring a
    deleted key back) and ``merged``, written last, which records what the target
    contains: the rows of every load and a digest of them that does not depend on their
    order, and the ids of merged batches.  A version without a complete record is ignored,
    so a merge that was stopped is simply done again.  A load is merged again when its
    rows are no longer those recorded, so late and corrected rows reach the target and a
    rerun changes nothing."""

    _MERGED = "load date, rows long, digest decimal(38,0), batch_id long"

    def __init__(self, spark: SparkSession, state_dir: str, key: str, data_cols: Sequence[str],
                 date_col: str = "CHANGED_DATE", load_col: str = "_load_date"):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.key = key
        self.data_cols = list(data_cols)
        self.date_col = date_col
        self.load_col = load_col

    def _versions(self) -> dict[int, bool]:
        """Each version's number, and whether it is complete.  Only a missing folder means none."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.dir}/versions")
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return {}
        return {int(f.getPath().getName()): fs.exists(path(f.getPath(), "merged/_SUCCESS")) for f in fs.listStatus(folder)}

    def _last(self) -> str | None:
        complete = [n for n, done in self._versions().items() if done]
        return f"{self.dir}/versions/{max(complete):010d}" if complete else None

    def merged(self) -> DataFrame:
        """What the target contains: ``load, rows, digest`` per load date, or ``batch_id`` per batch."""
        last = self._last()
        if last is None:
            return self.spark.createDataFrame([], self._MERGED)
        return self.spark.read.schema(self._MERGED).parquet(f"{last}/merged")

    def current(self) -> DataFrame | None:
        last = self._last()
        return None if last is None else self.spark.read.parquet(f"{last}/target")

    def merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; a batch id merged before is skipped."""
        merged = self.merged()
        if merged.filter(F.col("batch_id") == batch_id).isEmpty():
            new = self.spark.createDataFrame([(None, None, None, int(batch_id))], self._MERGED)
            self._write_version(rows, merged.unionByName(new))

    def _write_version(self, incoming_rows: DataFrame, merged: DataFrame, anew: bool = False) -> None:
        keep = self._kept()
        incoming = incoming_rows.select(*[_q(c) for c in keep])
        cur = None if anew else self.current()
        union = incoming if cur is None else cur.select(*[_q(c) for c in keep]).unionByName(incoming)
        version = f"{self.dir}/versions/{max(self._versions(), default=0) + 1:010d}"
        pick_latest(union, self.key, self.data_cols, self.date_col).write.parquet(f"{version}/target")
        merged.coalesce(1).write.parquet(f"{version}/merged")

    def _kept(self) -> list[str]:
        return [self.key] + [c for c in self.data_cols if c != self.key] + [self.date_col, self.load_col, "_source_file"]

    def _mark(self) -> Column:
        """A hash of a row; nulls count by their place."""
        columns = [_q(c) for c in self._kept()]
        return F.xxhash64(*columns, F.array(*[c.isNull() for c in columns]))

    def _lost_winners(self, rows: DataFrame, loads: DataFrame) -> bool:
        """Whether the target holds a row of these loads that ``rows`` no longer has."""
        old = self.current().join(loads, _q(self.load_col).eqNullSafe(F.col("_load")), "left_semi")
        return not old.select(self._mark().alias("_mark")).join(rows.select(self._mark().alias("_mark")), "_mark", "left_anti").isEmpty()

    def merge(self, rows: DataFrame, whole: bool = False) -> DataFrame | None:
        """Merge every load of ``rows`` that is new or has changed; return the new target.

        ``rows`` must hold all rows of each load in it, and with ``whole`` all loads there
        are.  If a row that had won is gone, its key's next best row may be in any load:
        with ``whole`` the target is then made anew from ``rows``, else it is an error."""
        digest = F.sum(self._mark().cast("decimal(20,0)")).cast("decimal(38,0)")
        given = {r["load"]: (r["rows"], r["digest"]) for r in rows.groupBy(_q(self.load_col).alias("load")).agg(F.count("*").alias("rows"), digest.alias("digest")).collect()}  # one row per load day
        merged = self.merged()
        known = {r["load"]: (r["rows"], r["digest"]) for r in merged.filter("rows is not null").collect()}
        new = [k for k, v in given.items() if known.get(k) != v]
        gone = [k for k in known if k not in given] if whole else []
        if not new and not gone:
            return self.current()
        altered = [(k,) for k in [*new, *gone] if k in known]
        anew = bool(altered) and self._lost_winners(rows, self.spark.createDataFrame(altered, "_load date"))
        if anew and not whole:
            raise ValueError("a merged load has lost rows that are in the target; merge all loads together, with whole=True")
        record = self.spark.createDataFrame([(k, *given[k], None) for k in (given if anew else new)], self._MERGED)
        if anew:
            self._write_version(rows, record, anew=True)
            return self.current()
        touched = self.spark.createDataFrame([(k,) for k in [*new, *gone]], "_load date")
        pending = rows.join(touched, _q(self.load_col).eqNullSafe(F.col("_load")), "left_semi")
        kept = merged.join(touched, F.col("load").eqNullSafe(F.col("_load")) & F.col("batch_id").isNull(), "left_anti")
        self._write_version(pending, kept.unionByName(record))
        return self.current()


def change_events(latest_per_load: DataFrame, key: str, compare_cols: Sequence[str],
                  deleted: Column, load_col: str = "_load_date") -> DataFrame:
    """Per key and load that touched it: whether the key is present after the load,
    and whether it was present before and with equal columns.

    ``latest_per_load`` holds, per key and load date, the winner over all rows up to
    and including that load."""
    w = Window.partitionBy(_q(key)).orderBy(F.col(load_col))
    cur = latest_per_load.withColumn("_present", ~deleted)
    prev_present = F.lag("_present").over(w)
    same = F.lit(True)
    for c in compare_cols:
        same = same & _q(c).eqNullSafe(F.lag(_q(c)).over(w))
    return cur.select(
        _q(key), F.col(load_col), F.col("_present"),
        F.coalesce(prev_present, F.lit(False)).alias("_was_present"),
        F.coalesce(same, F.lit(False)).alias("_same"),
    )
