"""Check queries on small synthetic inputs against results computed by hand from their rules."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support.catalog import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import write_tables

INVALID = "Invalid Andon"
MONDAY = date(2026, 11, 2)


def at_hour(hour):
    return datetime(2026, 11, 2) + timedelta(hours=hour)


def make_numbered_rows(columns, *rows):
    """Build row dicts with a sequential ``row_no`` starting at 1."""
    return [
        dict(zip(columns.split(), row), row_no=row_no)
        for row_no, row in enumerate(rows, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *args, **tables: QUERIES[name](
        spark, write_tables(tmp_path, tables), *args
    )


def test_unmatched_case_reasons(run):
    join_keys = [
        ("1", "ann"),
        (" 2", "ann"),
        ("1", " "),
        ("1", "ANN"),
        ("1", "bob"),
        ("01", "cy"),
    ]
    cases = make_numbered_rows("case_id requester", *join_keys, ("10", "ann"))
    resolution_rows = [("1", "ann", "Trace"), ("2", "ann", None), ("2", "ann", "Trace")]
    resolutions = make_numbered_rows("case_id associate category", *resolution_rows)
    assert_same_rows(
        run("unmatched_case_reasons", cases=cases, resolutions=resolutions),
        [
            (2, "2", "ann", "null_category"),
            (3, "1", "", "missing_key"),
            (4, "1", "ANN", "letter_case"),
            (5, "1", "bob", "other_associate"),
            (6, "01", "cy", "leading_zeros"),
            (7, "10", "ann", "no_resolution"),
        ],
    )


def test_case_resolution_lag(run):
    case_rows = [
        ("1", "2026-11-02 10:00"),
        ("1", "11/2/2026 10:30"),
        ("1", "2026-11-02 13:00"),
    ]
    cases = make_numbered_rows(
        "case_id case_date", *case_rows, ("N/A", "2026-11-02"), ("1", "soon")
    )
    resolution_rows = [
        ("1 ", "Ann ", at_hour(12)),
        ("1", "bob", at_hour(12)),
        ("1", "cy", at_hour(10)),
        ("N/A", "x", at_hour(5)),
    ]
    resolutions = make_numbered_rows("case_id associate resolved_at", *resolution_rows)
    assert_same_rows(
        run("case_resolution_lag", cases=cases, resolutions=resolutions),
        [
            (1, at_hour(10), 3, "cy", 0.0),
            (2, at_hour(10.5), 1, "Ann ", 1.5),
            (3, at_hour(13), None, None, None),
            (4, at_hour(0), None, None, None),
            (5, None, None, None, None),
        ],
    )


def test_supervisor_history(run):
    rows = [
        ("ann", "m2", at_hour(3)),
        ("ANN", "m1", at_hour(3)),
        ("ann", " M1", at_hour(1)),
        ("ann", "m1", at_hour(2)),
    ]
    skipped_rows = [("ann", "nan ", at_hour(4)), ("ann", "m9", None)]
    resolutions = make_numbered_rows(
        "associate supervisor resolved_at", *rows, *skipped_rows
    )
    assert_same_rows(
        run("supervisor_history", resolutions=resolutions),
        [
            ("ann", 1, "m1", at_hour(1), at_hour(3), 2),
            ("ann", 2, "m2", at_hour(3), at_hour(3), 1),
            ("ann", 3, "m1", at_hour(3), None, 1),
        ],
    )


def test_team_handoffs(run):
    initial_rows = [
        ("1", "a", at_hour(0)),
        ("1", "", at_hour(0.5)),
        ("1", "B", at_hour(1)),
        ("1", "a", at_hour(1)),
    ]
    remaining_rows = [
        ("1", "b", at_hour(3)),
        ("2", "a", at_hour(0)),
        ("2", "a", at_hour(1)),
        ("2", "b", at_hour(7)),
    ]
    resolutions = make_numbered_rows(
        "case_id supervisor resolved_at", *initial_rows, *remaining_rows
    )
    expected = [("a", "b", 3, 2, (1 + 2 + 6) / 3), ("b", "a", 1, 1, 0.0)]
    assert_same_rows(run("team_handoffs", resolutions=resolutions), expected)


def test_queue_daily_backlog(run):
    listings = make_numbered_rows(
        "sheet queue case_create_date case_transfer_date",
        ("Resolved Cases", "q", "2026-11-02", "2026-11-05"),
        ("Unassigned Cases", " q", "2026-11-02 09:00", None),
        ("Unresolved Cases", None, "2026-11-02", "2026-11-02 08:00"),
        ("Resolved Cases", "q", "2026-11-03", None),
        ("Unassigned Cases", "q", "2026-11-04", "2026-11-03"),
        ("Notes", "q", "2026-11-02", None),
    )
    assert_same_rows(
        run("queue_daily_backlog", review_queue=listings),
        [
            ("q", MONDAY, 2, 0, 2),
            ("q", date(2026, 11, 5), 0, 1, 1),
            (None, MONDAY, 1, 1, 0),
        ],
    )


def test_queue_tail_cases(run):
    # With 31 numeric values, TP90 is 1 (sorted index 27) and TP99 interpolates to 5 + 0.7 * 4.
    durations = ["9", "5", "5", *["1"] * 28, "5d"]
    rows = [("Resolved Cases", " x", duration, "3") for duration in durations]
    result_df = run(
        "queue_tail_cases",
        review_queue=make_numbered_rows("sheet case_id in_review time_to_close", *rows),
    )
    expected_tail = [
        (1, " x", 9.0, True, 1),
        (2, " x", 5.0, False, 2),
        (3, " x", 5.0, False, 2),
    ]
    assert_same_rows(
        result_df, [("Resolved Cases", "In Review", *row) for row in expected_tail]
    )


def test_category_rate_trend(run):
    case_rows = [("A", "2026-11-08", INVALID), ("A", "2026-11-23", "invalid andon")]
    cases = make_numbered_rows(
        "requester_skill case_date gap", *case_rows, ("A", "2026-11-30"), ("A", "soon")
    )
    resolutions = make_numbered_rows(
        "case_id category resolved_at", *[("9", "A", at_hour(0))] * 3
    )
    assert_same_rows(
        run("category_rate_trend", cases=cases, resolutions=resolutions),
        [
            ("A", MONDAY, 3, 1, 1, 0.3333, 1.0, 0.3333),
            ("A", date(2026, 11, 23), 0, 1, 0, math.inf, 0.0, 0.6667),
            ("A", date(2026, 11, 30), 0, 1, 0, math.inf, 0.0, math.inf),
        ],
    )


def test_case_volume_forecast(run):
    # The week indices have mean 12.5 and a sum of squared deviations of 1462.5 (12.5 * 117).
    case_rows = [
        ("Up ", "2027-01-03"),
        ("down", "2026-07-06"),
        ("up", "2027-01-04"),
        (" ", "2026-08-03"),
    ]
    result_df = run(
        "case_volume_forecast",
        cases=make_numbered_rows("requester_skill case_date", *case_rows),
        resolutions=[],
    )
    weeks = {
        week_no: date(2026, 7, 6) + timedelta(weeks=week_no)
        for week_no in range(26, 30)
    }
    rising = [
        ("up", day, 1 / 117, -8 / 117, (week_no - 8) / 117)
        for week_no, day in weeks.items()
    ]
    falling = [("down", day, -1 / 117, 17 / 117, 0.0) for day in weeks.values()]
    assert_same_rows(result_df, rising + falling)


def test_org_invalid_rollup(run):
    rows = [
        ("S", "m", "ann", "1", INVALID),
        ("s", "m", "ANN", " 1"),
        ("s", "N/A", "bob", "1"),
    ]
    cases = make_numbered_rows(
        "skip_manager requester_supervisor requester case_id gap", *rows, ("s", "m")
    )
    assert_same_rows(
        run("org_invalid_rollup", cases=cases),
        [
            (0, None, None, None, 4, 1, 0.25, 1),
            (1, "s", None, None, 4, 1, 0.25, 1),
            (2, "s", "m", None, 3, 1, 1 / 3, 1),
            (2, "s", None, None, 1, 0, 0.0, 1),
            (3, "s", "m", "ann", 2, 1, 0.5, 1),
            (3, "s", "m", None, 1, 0, 0.0, 0),
            (3, "s", None, "bob", 1, 0, 0.0, 1),
        ],
    )


def test_top_invalid_requesters(run):
    rows = [
        ("m", "dee", INVALID, "#Tool_error"),
        ("M", "Dee", INVALID),
        ("m", "ann", "Process"),
    ]
    rows += [("m", name, INVALID, "hello") for name in ("ann", "bob", "cy", "N/A")]
    cases = make_numbered_rows(
        "requester_supervisor requester gap advisor_comments", *rows, ("n", "ann")
    )
    assert_same_rows(
        run("top_invalid_requesters", cases=cases),
        [
            ("m", 1, "dee", 2, 2, "#Tool_error"),
            ("m", 2, "bob", 1, 1, "Other comments"),
            ("m", 3, "cy", 1, 1, "Other comments"),
        ],
    )


def test_manager_invalid_outliers(run):
    rows = (
        [("a", INVALID)] * 16
        + [("b",)] * 25
        + [("c", INVALID)] * 9
        + [("N/A", INVALID)]
    )
    assert_same_rows(
        run(
            "manager_invalid_outliers",
            cases=make_numbered_rows("requester_supervisor gap", *rows),
        ),
        [
            ("a", 16, 16, 1.0, 0.5, 4.0, "high"),
            ("b", 25, 0, 0.0, 0.5, -5.0, "low"),
            ("c", 9, 9, 1.0, 0.5, 3.0, "usual"),
        ],
    )


def test_case_validation_writes_accepted_and_quarantine_tables(spark, run, tmp_path):
    valid_row = (" 1", "ann", "2026-11-02")
    cases = make_numbered_rows(
        "case_id requester case_date",
        valid_row,
        ("nan ", "ann", "2026-02-30"),
        valid_row,
        ("2",),
    )
    result_df = run("case_validation", str(tmp_path / "out"), cases=cases)
    status_df = result_df.select("row_no", "accepted", "repeat_of")
    assert_same_rows(
        status_df, [(1, True, None), (2, False, None), (3, True, 1), (4, False, None)]
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/out/Accepted")
    assert_same_rows(accepted_df.select("row_no", "case_id"), [(1, " 1"), (3, " 1")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/Quarantine").select(
            "row_no", "case_id", "reasons"
        ),
        [
            (2, "nan ", "missing_case_id,bad_date"),
            (4, "2", "missing_requester,bad_date"),
        ],
    )


def test_report_reconciliation(run):
    allow_list_rows = [
        ("team", "R1"),
        ("case_category", "A"),
        ("resolution_category", "A"),
    ]
    cases = make_numbered_rows(
        "resolver requester_skill requester gap requester_supervisor",
        ("r2", "A", "ann", INVALID, "m1"),
        ("r1", "B", "ann", INVALID, "m1"),
        ("r1", "A", "ANN", INVALID, "m1"),
        ("r1", "A", "ann", "INVALID ANDON", "m1"),
        ("r1", "A", "ann", INVALID, "N/A"),
        ("r1", "A", "ann", INVALID, "m1 "),
        *[("r1", "A", " ann", INVALID, "m1")] * 2,
        ("r1", "A", "ann", "Process", "m1"),
    )
    resolution_rows = [
        ("9", "ann", "m0", "B"),
        ("9", "ann", " m1", "A"),
        ("9", "ann", "m2", "A"),
    ]
    result_df = run(
        "report_reconciliation",
        cases=cases,
        resolutions=make_numbered_rows(
            "case_id associate supervisor category", *resolution_rows
        ),
        allow_lists=make_numbered_rows("list_name entry", *allow_list_rows),
    )
    expected = [
        ("m1", None, "other_team", 1),
        ("m1", None, "other_category", 1),
        ("m1", None, "not_on_scorecard", 1),
        (None, "m1", "verdict_spelling", 1),
        (None, "m1", "no_manager", 1),
        ("m1 ", "m1", "other_manager", 1),
        ("m1", "m1", "agreed", 2),
    ]
    assert_same_rows(result_df, expected)
