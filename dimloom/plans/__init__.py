"""Jobs and reports built from the operators, one function of (spark, data_dir) per job.

``reference_sql(name)`` returns the plain SQL statement of what a query computes,
written against the input tables as views, for checking the Spark job with an
independent engine.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
