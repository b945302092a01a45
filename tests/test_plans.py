"""Physical plans: map-side top-1 before the shuffle, and no Python operator on row data."""

from dimloom import spec as S
from dimloom.plans import landing as PL
from dimloom.plans import silver as PS
from dimloom.sources import landing as L

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivors_limit_before_the_shuffle(spark, sf001):
    plan = _plan(PS.classify_from(spark, sf001, S.Z_MATERIAL).survivors())
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    lines = plan.splitlines()
    exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])


def test_no_python_on_row_data(spark, sf001):
    run = S.RunContext.create()
    frames = [
        L.parse_folder(PL.read_landing(spark, sf001), S.Z_MATERIAL, run),
        PS.silver_frame(PS.classify_from(spark, sf001, S.Z_DATE), run),
        PS.quarantine_frame([PS.classify_from(spark, sf001, t) for t in S.DEFAULT_SPECS], run),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_bronze_scan_reads_only_needed_columns(spark, sf001):
    df = PS.classify_from(spark, sf001, S.Z_MATERIAL).valid.select("MATERIAL_ID")
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "material_desc" not in scan and "net_price" not in scan
