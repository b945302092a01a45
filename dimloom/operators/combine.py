"""Unions by column name with type alignment.

Before a union, numeric types widen to their common type, exact ones to an exact one,
and any other conflict is cast to string, so neither ANSI nor legacy coercion decides the outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_NUMERIC_RANK = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]


# Decimal digits of each whole-number type.
_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _as_decimal(t: T.DataType) -> T.DecimalType | None:
    """The decimal that holds every value of an exact numeric type."""
    return t if isinstance(t, T.DecimalType) else T.DecimalType(_DIGITS[type(t)], 0) if type(t) in _DIGITS else None


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    wide = [_as_decimal(t) for t in (a, b)]
    if T.DecimalType in (type(a), type(b)) and all(wide):
        scale = max(t.scale for t in wide)
        precision = max(t.precision - t.scale for t in wide) + scale
        return T.DecimalType(precision, scale) if precision <= 38 else T.StringType()
    if T.DecimalType in (type(a), type(b)) and isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    ra = next((i for i, t in enumerate(_NUMERIC_RANK) if isinstance(a, t)), None)
    rb = next((i for i, t in enumerate(_NUMERIC_RANK) if isinstance(b, t)), None)
    if ra is not None and rb is not None:
        return _NUMERIC_RANK[max(ra, rb)]()
    return T.StringType()


def aligned_types(frames: Sequence[DataFrame]) -> dict[str, T.DataType]:
    """The common type of each column name over all frames."""
    out: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            out[f.name] = _common_type(out[f.name], f.dataType) if f.name in out else f.dataType
    return out


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _align(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    exprs = []
    for f in df.schema.fields:
        t = types[f.name]
        exprs.append(_ident(f.name) if f.dataType == t
                     else f"CAST({_ident(f.name)} AS {t.simpleString()}) AS {_ident(f.name)}")
    return df.selectExpr(*exprs)


def union_strict(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by name; all frames must carry the same set of column names."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    first = set(frames[0].columns)
    for df in frames[1:]:
        if set(df.columns) != first:
            raise ValueError(
                f"column sets differ: {sorted(first ^ set(df.columns))} are not in every input"
            )
    types = aligned_types(frames)
    return reduce(lambda a, b: a.unionByName(b), [_align(df, types) for df in frames])


def union_lenient(frames: Sequence[DataFrame], column_order: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL by name; a column absent from an input is null there.

    ``column_order`` fixes the output order; by default columns appear in order
    of first occurrence."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    types = aligned_types(frames)
    order = list(column_order) if column_order is not None else list(types)
    filled = []
    for df in frames:
        fields = {f.name: f.dataType for f in df.schema.fields}
        exprs = []
        for c in order:
            t = types[c]
            if c not in fields:
                exprs.append(f"CAST(NULL AS {t.simpleString()}) AS {_ident(c)}")
            elif fields[c] == t:
                exprs.append(_ident(c))
            else:
                exprs.append(f"CAST({_ident(c)} AS {t.simpleString()}) AS {_ident(c)}")
        filled.append(df.selectExpr(*exprs))
    return reduce(lambda a, b: a.unionByName(b), filled)
