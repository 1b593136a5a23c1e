"""Business configuration: standard tags, team members and category lists.

The lists here are defaults. An ``allow_lists`` or ``category_groups`` table in a job's data
directory overrides them.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casetally.operators.columns import require_columns
from casetally.sources.tables import has_table, read_table

# Cutoff date of the warehouse tables. Jobs that read export files default to today.
CLOSING_DATE = date(2027, 1, 7)

# The hashtags that advisors are asked to use, in report order. Ties resolve to the earlier tag.
STANDARD_TAGS = (
    "#Review_needed",
    "#Tool_not_used",
    "#Tool_used_confirmation",
    "#Tool_used_incorrect_prompt",
    "#Tool_error",
)
SIMILARITY_THRESHOLD = 0.80

# Advisors, case categories and resolution categories included in the weekly review.
DEFAULT_ALLOW_LISTS = {
    "team": [f"resolver_{number:02}" for number in range(1, 10)],
    "case_category": [
        "Missing Inbound - Region A",
        "Missing Inbound - Region B",
        "High Value Proactive - Regional",
        "High Value Investigation - Regional",
        "Missing Inbound - Region C",
        "High Priority Proactive - Regional",
        "Missing Inbound - Region D",
        "Missing Inbound - Region E",
        "High Value Investigation - Regional Alt Lang 1",
        "High Value Investigation - Regional Alt Lang 2",
    ],
    "resolution_category": [
        "Missing Inbound - Region B",
        "Missing Inbound - Region D",
        "Missing Inbound - Region A",
        "Missing Inbound - Region E",
        "Missing Inbound - Region C",
        "High Priority Proactive - Regional",
        "High Value Investigation - Regional",
        "Low Value Investigation - Regional",
        "High Value Investigation - Regional Alt Lang 1",
        "Low Value Investigation - Regional Alt Lang 2",
        "High Value Investigation - Regional Alt Lang 2",
        "Low Value Investigation - Regional Alt Lang 1",
    ],
}

# The comment report's taxonomy: the parent groups in report order, each with its categories.
DEFAULT_CATEGORY_GROUPS = {
    "Non-Investigation": [
        "Fee Correction Automated",
        "Manual Warehouse Damage",
        "Manual Order Review",
        "Outreach - Regional Alt Lang",
        "Fee Correction",
        "Manual Carrier Damage",
        "Customer Return Escalation",
        "Warehouse Lost Automated - FE",
        "Warehouse Damage Automated",
        "Manual Warehouse Lost",
        "Manual Customer Refund",
        "Refunds",
        "Warehouse Lost Automated - SOP",
        "Manual Warehouse Removal",
        "Manual Warehouse Disposal",
        "Customer Return Escalation - Regional",
        "Warehouse Lost Automated - Regional",
        "Top Defective Seller",
        "Outreach - Regional Calldown",
        "Outreach - Tollgate",
        "Return Verification",
        "Service Fee",
    ],
    "Overall Investigation": [
        "HV Investigation MX",
        "Missing Inbound - US",
        "High Priority Proactive - US",
        "HV Investigation AU",
        "High Priority - Regional",
        "HV Investigation JP",
        "HV Investigation US",
        "High Priority - US",
        "Investigation Ineligible",
        "HV Investigation Regional",
        "HV Investigation MX - Alt Lang",
        "Missing Inbound - CA",
        "HV Investigation BR",
        "Missing",
        "Missing Inbound - Region A",
        "High Priority Proactive - CA",
        "HV Investigation MX - Spanish",
        "High Priority Proactive - Regional",
        "HV Investigation SA",
        "HV Investigation AE",
        "Missing Inbound - Region C",
        "Missing Inbound - Region B",
        "High Priority - CA",
        "HV Investigation TR",
        "Missing Inbound - Region E",
        "HV Investigation PL",
        "HV Investigation Regional - Alt Lang 1",
        "Missing Inbound - Region D",
        "HV Investigation Regional - Alt Lang 2",
        "HV Investigation AU - Alt Lang",
        "HV Investigation BR - Portuguese",
        "HV Investigation EG",
    ],
    "Distribution": [
        "Replenish",
        "Manual Missing Inbound - Distribution",
        "Warehousing & Distribution",
        "Replenish Snowball",
    ],
    "Audit": ["Proactive Cost Audit"],
    "Disputes": ["Defect Disputes Regional", "Defect Disputes"],
}


def allow_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly review's allow lists as ``entry_no``, ``list_name`` and ``entry``."""
    columns = ("entry_no", "list_name", "entry")
    return _read_table_or_default(
        spark, data_dir, "allow_lists", columns, DEFAULT_ALLOW_LISTS
    )


def category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category taxonomy as ``entry_no``, ``group_name`` and ``category``."""
    columns = ("entry_no", "group_name", "category")
    return _read_table_or_default(
        spark, data_dir, "category_groups", columns, DEFAULT_CATEGORY_GROUPS
    )


def _read_table_or_default(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    default: Mapping[str, Sequence[str]],
) -> DataFrame:
    if has_table(spark, data_dir, table_name):
        df = read_table(spark, data_dir, table_name)
        require_columns(df, columns, table_name)
        return df
    entries = [
        (group, member) for group, members in default.items() for member in members
    ]
    rows = [
        dict(zip(columns, (entry_no, *entry)))
        for entry_no, entry in enumerate(entries, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
