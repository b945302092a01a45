"""Name rules for columns and tables.

Column names are standardized on the driver from the schema (a schema is small);
the same rule is also offered as a Column expression for header names held in
data, such as the header line of a landed file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ALNUM_UPPER = re.compile(r"[^A-Z0-9]+")
_NON_ALNUM_LOWER = re.compile(r"[^a-z0-9]+")


class NameCollisionError(ValueError):
    """Two raw names standardize to the same name, or a name standardizes to ''."""


def standard_column_name(raw: str) -> str:
    """Silver column name: strip spaces, upper-case, runs of non [A-Z0-9] become '_', outer '_' dropped."""
    return _NON_ALNUM_UPPER.sub("_", raw.strip(" ").upper()).strip("_")


def bronze_column_name(raw: str) -> str:
    """Bronze column name: lower-case, runs of non [a-z0-9] become '_', outer '_' dropped."""
    return _NON_ALNUM_LOWER.sub("_", raw.lower()).strip("_")


def check_unique(mapping: dict[str, str], what: str = "column") -> None:
    """Raise when two raw names map to one name, or a raw name maps to ''."""
    seen: dict[str, list[str]] = {}
    for raw, std in mapping.items():
        seen.setdefault(std, []).append(raw)
    problems = []
    for std, raws in seen.items():
        if std == "":
            problems.append(f"{raws!r} standardize to an empty {what} name")
        elif len(raws) > 1:
            problems.append(f"{raws!r} all standardize to {std!r}")
    if problems:
        raise NameCollisionError("; ".join(problems))


def standard_name_col(raw: Column) -> Column:
    """``standard_column_name`` as a Spark expression."""
    up = F.upper(F.trim(raw))
    return F.regexp_replace(F.regexp_replace(up, "[^A-Z0-9]+", "_"), "^_+|_+$", "")


def bronze_name_col(raw: Column) -> Column:
    """``bronze_column_name`` as a Spark expression."""
    low = F.lower(raw)
    return F.regexp_replace(F.regexp_replace(low, "[^a-z0-9]+", "_"), "^_+|_+$", "")


def table_name(folder: str) -> str:
    """Table name of a landing folder: characters outside [a-zA-Z0-9_] become '_', runs of '_' one, lower-case."""
    return re.sub("_+", "_", re.sub("[^a-zA-Z0-9_]", "_", folder)).lower()


def table_names(folders: Sequence[str]) -> dict[str, str]:
    """Each folder's table name; raises, naming both folders, when two would share one."""
    names: dict[str, str] = {}
    for folder in folders:
        name = table_name(folder)
        other = next((f for f, n in names.items() if n == name), None)
        if other is not None and other != folder:
            raise NameCollisionError(f"landing folders {other!r} and {folder!r} both give table {name!r}")
        names[folder] = name
    return names
