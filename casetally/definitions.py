"""Reference queries in plain DuckDB SQL, used to verify the results of the Spark jobs.

Each query is stored in ``sql/<name>.sql`` next to the code it describes. A directive such as
``-- uses: a, b AS c`` includes other files as the CTEs ``a`` and ``c``.
The placeholders ``$space``, ``$markers`` and ``$tags`` expand to the whitespace characters, the
list of null markers and the list of standard tags.
"""

import re
from pathlib import Path
from string import Template

from casetally.functions.text import NULL_MARKERS, WHITE_SPACE
from casetally.settings import STANDARD_TAGS

_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_CONSTANTS = {
    "space": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    + ")",
    "markers": list(NULL_MARKERS),
    "tags": list(STANDARD_TAGS),
}
_JOB_RESULTS = {
    "weekly_review_job": "associate_scorecard",
    "rate_report_job": "reported_category_rates",
    "queue_report_job": "queue_statistics",
    "comment_report_job": "label_contributions",
}


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Return SQL file paths keyed by stem, with job names as aliases for their result queries."""
    folders = [Path(__file__).parent, *extra_folders]
    files = {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
    return files | {job: files[result] for job, result in _JOB_RESULTS.items()}


def build_sql_definition(name: str, *extra_folders: Path) -> str:
    """Build a query, with its dependencies as CTEs, over views named after the warehouse tables."""
    files = find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(file_name: str, alias: str | None = None) -> None:
        sql = files[file_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                add_cte(*dependency.split(" AS "))
        ctes.setdefault(alias or file_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return Template(f"WITH {cte_sql}\nSELECT * FROM {name}").substitute(_CONSTANTS)
