"""Cast rules.

Every cast is a built-in expression guarded by a pattern, so a value that is not
in the expected form becomes null whatever ``spark.sql.ansi.enabled`` says, and
Spark's lenient parsing (``12d``, ``1.9`` to int, single-digit date parts) never
lets a malformed value through.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign, then digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Plain notation (digits with at most one decimal point, at least one digit) or
# with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"

# Spark type names of integral and fractional numbers.
_INTEGRAL_TYPES = {"byte", "tinyint", "short", "smallint", "int", "integer", "long", "bigint"}
_FRACTIONAL_TYPES = {"float", "real", "double", "decimal", "dec", "numeric"}

_DECIMAL_RULE = re.compile(r"^\s*decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)\s*$", re.IGNORECASE)


def cast_int(c: Column) -> Column:
    """32-bit integer from an optional sign and digits; null otherwise or out of range."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def cast_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal from a plain or exponent number, rounded half away from zero; null on overflow."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(T.DecimalType(precision, scale)))


def cast_date_iso(c: Column) -> Column:
    """Date from exactly yyyy-MM-dd naming a real day."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def cast_date_dotted(c: Column) -> Column:
    """Date from exactly dd.MM.yyyy naming a real day (31.12.9999 included)."""
    return F.when(c.rlike(DOTTED_DATE_PATTERN), F.try_to_date(c, "dd.MM.yyyy"))


def cast_generic(c: Column, type_name: str) -> Column:
    """Cast to any Spark type; numeric targets accept only plain or exponent numbers."""
    base = type_name.strip().lower().split("(")[0].strip()
    if base in _INTEGRAL_TYPES:
        return F.when(c.rlike(INT_PATTERN), c.try_cast(type_name))
    if base in _FRACTIONAL_TYPES:
        return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(type_name))
    return c.try_cast(type_name)


def cast_by_rule(c: Column, rule: str, current_type: T.DataType | None = None) -> Column:
    """Apply one rule text: int, date, date_ddmmyyyy, decimal(p,s) or a Spark type name."""
    text = rule.strip()
    low = text.lower()
    if isinstance(current_type, T.DateType) and low in ("date", "date_ddmmyyyy"):
        return c
    if current_type is not None and not isinstance(current_type, T.StringType):
        c = c.cast("string")
    if low == "int":
        return cast_int(c)
    if low == "date":
        return cast_date_iso(c)
    if low == "date_ddmmyyyy":
        return cast_date_dotted(c)
    m = _DECIMAL_RULE.match(text)
    if m:
        return cast_decimal(c, int(m.group(1)), int(m.group(2)))
    return cast_generic(c, text)


def apply_cast_rules(df: DataFrame, rules: dict) -> DataFrame:
    """Replace each ruled column in place; a rule for an absent column is skipped."""
    if not rules:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name in rules:
            cols.append(cast_by_rule(F.col(f"`{name}`"), rules[name], types[name]).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)
