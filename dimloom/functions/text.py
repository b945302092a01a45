"""Text predicates shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 at both ends; tabs and other white space stay.  All spaces give ''."""
    return F.trim(c)


def is_blank(c: Column) -> Column:
    """Null or '' (the value is expected to be trimmed already).  Never null itself."""
    return c.isNull() | (c.cast("string") == F.lit(""))


def is_present(c: Column) -> Column:
    """Neither null nor ''.  Never null itself."""
    return ~is_blank(c)


def trimmed_key(c: Column) -> Column:
    """A key trimmed of spaces, null when it is null or ''."""
    t = F.trim(c)
    return F.when(t != F.lit(""), t)
