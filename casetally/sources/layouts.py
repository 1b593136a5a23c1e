"""Export definitions: file name patterns, header mappings and each report's required columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExportKind:
    """Exports named ``<prefix>*<suffix>``. ``headers`` maps canonical names to source headers."""

    name: str
    prefix: str
    suffixes: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    ignored_name: str = ""

    def accepts(self, file_name: str) -> bool:
        """Return whether a file name matches this export kind (case-sensitive)."""
        matches_pattern = file_name.startswith(self.prefix) and file_name.endswith(
            self.suffixes
        )
        return matches_pattern and file_name != self.ignored_name

    def selector(self) -> Column:
        """Return the equivalent of :meth:`accepts` as a predicate on the ``file_name`` column."""
        name = F.col("file_name")
        has_suffix = reduce(or_, map(name.endswith, self.suffixes))
        return name.startswith(self.prefix) & has_suffix & (name != self.ignored_name)

    @property
    def pattern(self) -> str:
        """The file name pattern in human-readable form."""
        return " or ".join(f"{self.prefix}*{suffix}" for suffix in self.suffixes)


ID_HEADER = "Case ID"
CASE_HEADERS = {
    "case_id": ID_HEADER,
    "requester": "Requester",
    "requester_skill": "Requester Skill",
    "requester_supervisor": "Requester Supervisor",
    "skip_manager": "Skip Manager",
    "resolver": "Resolver",
    "gap": "Gap",
    "site": "Site",
    "case_date": "Date",
    "question": "Question",
    "advisor_comments": "Advisor Comments",
    "category": "Category",
}
RESOLUTION_HEADERS = {
    "case_id": ID_HEADER,
    "associate": "Associate",
    "supervisor": "Supervisor",
    "category": "Category",
}
# Optional columns, present only in some teams' resolution exports.
RESOLUTION_MEASURES = {
    "touches": "Touches",
    "handle_minutes": "Handle Minutes",
    "reopened": "Reopened",
}

CASES = ExportKind("cases", "case_data_", (".csv",), CASE_HEADERS)
RESOLUTIONS = ExportKind(
    "resolutions", "resolution_data_", (".csv",), RESOLUTION_HEADERS
)
QUEUE = ExportKind("queue", "review_queue_", (".xlsx",))
# The comment report reads the latest file regardless of name, excluding a copy of its own output.
ENRICHED_CASES = ExportKind(
    "any",
    "",
    (".csv", ".xlsx"),
    {**CASE_HEADERS, "enriched_category": "Enriched Category"},
    ignored_name="cleaned_report.xlsx",
)

_REQUIRED_ENRICHMENT_COLUMNS = ("case_id", "requester", "requester_skill", "gap")
REQUIRED_CASE_COLUMNS = {
    "weekly": (
        *_REQUIRED_ENRICHMENT_COLUMNS,
        "resolver",
        "site",
        "case_date",
        "question",
        "advisor_comments",
    ),
    "rates": (*_REQUIRED_ENRICHMENT_COLUMNS, "requester_supervisor"),
    "comments": (
        "case_id",
        "advisor_comments",
        "enriched_category",
        "resolver",
        "skip_manager",
        "requester_supervisor",
    ),
}


def required_case_headers(report: str) -> list[str]:
    """Return the case export headers a report requires. Resolution headers are all required."""
    return [ENRICHED_CASES.headers[column] for column in REQUIRED_CASE_COLUMNS[report]]
