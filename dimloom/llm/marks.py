"""A filter of fixed size that tells which rows may be among some chosen ones.

It holds one bit for each of 2^25 remainders, 4 MB in all.  A chosen row always passes; of
the others ever more pass the more are chosen, so what passes still has to be joined.  The
join then shuffles few rows in place of all texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19


def chosen_marks(marks: DataFrame, column: str) -> np.ndarray:
    """The filter for the 64-bit hashes in a column."""
    place = F.shiftrightunsigned(column, 6).bitwiseAND(F.lit(WORDS - 1)).alias("place")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(F.lit(63)).cast("int"))
    rows = marks.groupBy(place).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(WORDS, np.uint64)
    out[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def passes(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be a chosen one."""
    h = marks.view(np.uint64)
    return (bits[(h >> np.uint64(6)) & np.uint64(WORDS - 1)] >> (h & np.uint64(63)) & np.uint64(1)).astype(bool)


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key, a 64-bit hash that is never null, is not among the dropped ones.

    Only rows that pass the filter take part in the join."""
    bits = rows.sparkSession.createDataFrame([(chosen_marks(dropped, key).tobytes(),)], "bits binary").scalar()
    mark = F.col(key)
    place = F.shiftrightunsigned(mark, 6).bitwiseAND(F.lit(WORDS - 1)) * 8 + F.shiftrightunsigned(mark, 3).bitwiseAND(F.lit(7)) + 1
    byte = F.conv(F.hex(F.substring(bits, place.cast("int"), F.lit(1))), 16, 10).cast("int")
    may_go = F.getbit(byte, mark.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.filter(~may_go).unionByName(rows.filter(may_go).join(dropped.select(key), key, "left_anti").select(*rows.columns))
