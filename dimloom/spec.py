"""Table rules and run context.

A ``TableSpec`` describes one dimension: the landing folder it is loaded from,
its declared data columns (standardized names, in output order), business key,
required columns and cast rules.  The five shipped dimensions are defined at the
bottom of this module; callers may pass their own specs everywhere.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

# The six lineage columns stamped on every bronze row, in table order.
LINEAGE_COLUMNS = (
    "_ingestion_time",
    "_load_date",
    "_pipeline_run_id",
    "_source_file",
    "_source_folder",
    "_delimiter_used",
)

# The three audit columns appended to every silver row.
AUDIT_COLUMNS = ("_silver_process_time", "_silver_pipeline_run_id", "_source_bronze_table")

# The six tag columns of a quarantined row.
TAG_COLUMNS = (
    "_quarantine_time",
    "_quarantine_type",
    "_quarantine_reason",
    "_missing_required_cols",
    "_silver_pipeline_run_id",
    "_source_bronze_table",
)

BAD_RECORD = "BAD_RECORD"
BAD_RECORD_REASON = "MANDATORY_COLUMNS_MISSING_OR_BLANK"
DUPLICATE = "DUPLICATE"
DUPLICATE_REASON = "DUPLICATE_RECORD_FOUND"


def _split_names(value) -> tuple[str, ...]:
    """Accept a list of names or comma-joined strings and return clean names."""
    if value is None:
        return ()
    if isinstance(value, str):
        value = [value]
    out: list[str] = []
    for item in value:
        for part in str(item).split(","):
            part = part.strip()
            if part:
                out.append(part)
    return tuple(out)


@dataclass(frozen=True)
class TableSpec:
    """Rules for one dimension table.

    ``columns`` are the standardized data column names in output order; columns
    found in the data but not declared are appended after them.  ``keys`` and
    ``required`` accept lists or comma-joined strings.  ``casts`` maps a
    standardized column to a rule: ``int``, ``date`` (yyyy-MM-dd),
    ``date_ddmmyyyy`` (dd.MM.yyyy), ``decimal(p,s)`` or any Spark type name.
    ``order_by`` names columns that rank before the default survivor order.
    """

    name: str
    folder: str
    columns: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    casts: dict = field(default_factory=dict)
    order_by: tuple[str, ...] = ()
    delimiter: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "keys", _split_names(self.keys))
        object.__setattr__(self, "required", _split_names(self.required))
        object.__setattr__(self, "columns", tuple(self.columns))
        object.__setattr__(self, "order_by", _split_names(self.order_by))

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        """Declared columns under their bronze (lower-case) names."""
        return tuple(c.lower() for c in self.columns)


@dataclass(frozen=True)
class RunContext:
    """One run of a job: its id and the single time stamped on all its rows."""

    run_id: str
    as_of: _dt.datetime

    @staticmethod
    def create(run_id: str | None = None, as_of: _dt.datetime | None = None) -> "RunContext":
        if as_of is None:
            as_of = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        if run_id is None:
            run_id = "run-" + uuid.uuid4().hex[:12]
        return RunContext(run_id=run_id, as_of=as_of)

    @property
    def load_date(self) -> _dt.date:
        return self.as_of.astimezone(_dt.timezone.utc).date()


# ---------------------------------------------------------------------------
# The shipped dimensions.  Keys, required columns and casts are the business
# rules of the daily master-data load.
# ---------------------------------------------------------------------------

Z_DATE = TableSpec(
    name="z_date",
    folder="z_date",
    columns=("ID_DATE", "DATE", "YEAR", "MONTH", "DAY", "FISCAL_PERIOD", "WEEKDAY"),
    keys=("ID_DATE",),
    required=("ID_DATE", "DATE"),
    casts={"DATE": "date", "YEAR": "int", "MONTH": "int", "DAY": "int"},
)

Z_DISTCH = TableSpec(
    name="z_distch",
    folder="z_distch",
    columns=("DISTRIBUTION_CHANNEL_CD", "DISTRIBUTION_CHANNEL_DESC", "DISTRIBUTION_CHANNEL_TYPE"),
    keys=("DISTRIBUTION_CHANNEL_CD",),
    required=("DISTRIBUTION_CHANNEL_CD", "DISTRIBUTION_CHANNEL_DESC", "DISTRIBUTION_CHANNEL_TYPE"),
)

Z_MATERIAL = TableSpec(
    name="z_material",
    folder="z_material",
    columns=(
        "MATERIAL_ID", "MATERIAL_TYPE", "MATERIAL_DESC", "MATERIAL_GROUP", "BASE_UOM",
        "PRODUCT_HIERARCHY", "NET_PRICE", "GROSS_WEIGHT", "CREATED_ON", "CHANGED_ON",
        "DELETION_FLAG", "DIVISION",
    ),
    keys=("MATERIAL_ID",),
    required=("MATERIAL_ID", "MATERIAL_TYPE"),
)

Z_PRFCENT = TableSpec(
    name="z_prfcent",
    folder="z_prfcent",
    columns=(
        "PROFIT_CENTER_CD", "CONTROLLING_AREA", "PROFIT_CENTER_NAME", "PARENT_PROFIT_CENTER",
        "VALID_FROM", "VALID_TO", "COMPANY_CODE", "SEGMENT", "PERSON_RESPONSIBLE",
    ),
    keys=("PROFIT_CENTER_CD",),
    required=("PROFIT_CENTER_CD",),
)

Z_PRODGRP = TableSpec(
    name="z_prodgrp",
    folder="z_prodgrp",
    columns=("PRODUCT_GROUP_HIERARCHY", "HIERARCHY_LEVEL", "DESCRIPTION", "LANGUAGE", "CHANGED_ON"),
    keys=("PRODUCT_GROUP_HIERARCHY",),
    required=("PRODUCT_GROUP_HIERARCHY",),
)

# The configured dimensions of the daily load, in load order.
DEFAULT_SPECS = (Z_DATE, Z_DISTCH, Z_MATERIAL, Z_PRFCENT, Z_PRODGRP)
SPECS_BY_NAME = {s.name: s for s in DEFAULT_SPECS}
CONFIGURED_FOLDERS = tuple(s.folder for s in DEFAULT_SPECS)

# A configured folder that receives no extract: the load still creates its table.
Z_SALESORG = TableSpec(
    name="z_salesorg",
    folder="z_salesorg",
    columns=("SALES_ORG_CD", "SALES_ORG_DESC"),
    keys=("SALES_ORG_CD",),
    required=("SALES_ORG_CD",),
)
