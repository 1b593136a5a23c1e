"""Small tables of edge-case test data. All names, comments and corrupt files are synthetic."""

import csv
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from casetally.sources.layouts import CASE_HEADERS, RESOLUTION_HEADERS
from tests.support.files import RawCellXml, csv_bytes, workbook_bytes

SHEETS = ["Unassigned Cases", "Unresolved Cases", "Resolved Cases"]
QUEUE_HEADERS = {
    "case_id": "Case ID",
    "queue": " queue",
    "category": "CATEGORY",
    "transfer_to_review": "Transfer to Review",
    "in_review": "In Review ",
    "time_to_close": "Time to Close",
    "case_create_date": "case_create_date",
    "case_transfer_date": "Last_Transfer_Date (UTC)",
}

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "cases": {
        "row_no": _LONG,
        **dict.fromkeys(CASE_HEADERS, _TEXT),
        "received_at": _TIME,
    },
    "resolutions": {
        "row_no": _LONG,
        **dict.fromkeys(RESOLUTION_HEADERS, _TEXT),
        "resolved_at": _TIME,
    },
    "review_queue": {
        "row_no": _LONG,
        "sheet": _TEXT,
        **dict.fromkeys(QUEUE_HEADERS, _TEXT),
    },
    "export_files": {
        "file_id": _LONG,
        "folder": _TEXT,
        "file_name": _TEXT,
        "modified_at": _TIME,
        "body": pa.binary(),
    },
    "comment_reviews": {
        "review_id": _LONG,
        "comment_text": _TEXT,
        "reviewed_tag": _TEXT,
        "reviewed_at": _TIME,
    },
    "allow_lists": {"entry_no": _LONG, "list_name": _TEXT, "entry": _TEXT},
    "category_groups": {"entry_no": _LONG, "group_name": _TEXT, "category": _TEXT},
}

_MISSING = [None, "", " ", "N/A", "nan ", "None"]
_IDS = [
    "007",
    "007",
    "007",
    " 007\t",
    "7",
    "000",
    "a|b",
    *map(str, range(100, 130)),
    *_MISSING,
]
_PEOPLE = [
    "ann",
    "ann",
    "ann",
    "ANN",
    "bob\xa0",
    "bob",
    "Zoë",
    "ZOË",
    "cy",
    "kimberley12",
]
_SUPERVISORS = ["ann", "bob", "Dee", "dee ", "eve", "Grand Total", "cy"]
_CATEGORIES = [
    "Trace",
    "Trace",
    "Trace ",
    "trace",
    "Trase",
    "Claim",
    "Dock",
    "Rivière",
    "Other",
]
_VERDICTS = ["Invalid Andon", " Invalid Andon", "invalid andon", "Process", "", None]
_DATES = [
    "2026-11-01 01:30:00",
    "2026-03-08T2:30",
    " 2026-12-28 ",
    "1/3/2027 9:05",
    "2027-01-04",
    "11/24/2026 23:59:59",
    "2026-11-17 10:00",
    "1970-01-01",
    "31/12/2026",
    "2026-02-29",
    "2026-1-5",
    "2026-11-02 24:00",
    "2026-11-02 10:00:60",
    "2026-11-02 10:00:00Z",
    "TBD",
    None,
]
_DURATIONS = [
    "0",
    "-0",
    "10",
    "9.99",
    " 35 ",
    "+.5",
    "1e2",
    "-3",
    "5.",
    "1e999",
    "5d",
    "3,5",
    None,
]
COMMENTS = [
    "review_needed",
    "tool not used",
    "tool_eror1234",
    "tool_eror12345",
    "#Tool_eror: see log",
    "###TOOL_USED_CONFIRMATION",
    "#Tool_used_incorrect_prompts again",
    "note \t#Tool_error",
    "#Tool_eror 1234567890",
    "note  #Tool_error  #Review_needed",
    "note #Tool_error",
    "#",
    "#Tool_eror  #Review_needed",
    "see #coach and #Coach",
    "#coachs",
    "#caoch #coached",
    "#déjà_vu 👍",
    'said "no",\nthen left\\',
    "long " * 4_000 + "#tail",
    *_MISSING,
]


def generate_edge_case_tables(seed=11):
    """Generate edge-case rows for every table, as ``{table name: list of row dicts}``."""
    rng = random.Random(seed)
    allow_lists = {
        "team": ["Adv1", "adv2", "adv2"],
        "case_category": ["Trace", "Claim", "Trace"],
        "resolution_category": ["Trace", "Dock", "Rivière"],
    }
    groups = [
        ("Inquiry", "Trace "),
        ("Docks", "dock"),
        ("Inquiry", "Claim"),
        ("Yard", "DOCK"),
    ]
    reviews = [
        _random_review(rng) | {"review_id": review_id} for review_id in range(60)
    ]
    return {
        "cases": _assign_row_numbers(
            rng,
            [
                _random_case(rng) | {"received_at": _random_timestamp(rng)}
                for _ in range(400)
            ],
        ),
        "resolutions": _assign_row_numbers(
            rng,
            [
                _random_resolution(rng) | {"resolved_at": _random_timestamp(rng)}
                for _ in range(300)
            ],
        ),
        "review_queue": _assign_row_numbers(
            rng,
            [
                _random_listing(rng) | {"sheet": rng.choice([*SHEETS, "Old"])}
                for _ in range(300)
            ],
        ),
        "export_files": _random_export_files(rng),
        "comment_reviews": reviews + reviews[:5],
        "allow_lists": _entries(
            "allow_lists", [(n, e) for n in allow_lists for e in allow_lists[n]]
        ),
        "category_groups": _entries("category_groups", groups),
    }


def to_arrow_table(table_name, rows):
    """Convert rows to an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def write_tables(tables_dir, tables):
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), tables_dir / f"{name}.parquet")
    return str(tables_dir)


def _entries(table_name, pairs):
    return [
        dict(zip(SCHEMAS[table_name], (entry_no, *pair)))
        for entry_no, pair in enumerate(pairs, 1)
    ]


def _assign_row_numbers(rng, rows):
    row_numbers = rng.sample(range(10 * len(rows)), len(rows))
    return [row | {"row_no": row_no} for row, row_no in zip(rows, row_numbers)]


def _random_timestamp(rng):
    base_time = rng.choice(
        [datetime(2026, 11, 1), datetime(2026, 11, 24, 9), datetime(2027, 1, 4)]
    )
    return (
        base_time + timedelta(minutes=15 * rng.randrange(24))
        if rng.random() < 0.95
        else None
    )


def _random_case(rng):
    return {
        "case_id": rng.choice([*_IDS, "0100", "999"]),
        "requester": rng.choice([*_PEOPLE, "kimberly12", "kimbrly1", *_MISSING]),
        "requester_skill": rng.choice(_CATEGORIES + _MISSING),
        "requester_supervisor": rng.choice([*_SUPERVISORS, "flo", *_MISSING]),
        "skip_manager": rng.choice(["eve", "EVE", "gil", None, ""]),
        "resolver": rng.choice(["adv1", "ADV2 ", "adv2", "adv3", None, " "]),
        "gap": rng.choice(_VERDICTS),
        "site": rng.choice(
            ["North", " north", "a/b", "Drûm", "x=%41", "Unknown", "12", *_MISSING]
        ),
        "case_date": rng.choice(_DATES),
        "question": rng.choice(
            ['why, "really"?', "two\r\nlines", " padded ", "\\", *_MISSING]
        ),
        "advisor_comments": rng.choice(COMMENTS),
        "category": rng.choice(["Guidance", None]),
    }


def _random_resolution(rng):
    return {
        "case_id": rng.choice(_IDS),
        "associate": rng.choice([*_PEOPLE, "dee", *_MISSING]),
        "supervisor": rng.choice(_SUPERVISORS + _MISSING),
        "category": rng.choice(_CATEGORIES + _MISSING),
    }


def _random_listing(rng):
    tier = rng.choice(["hv", "lv", "lv", "other"])

    def random_duration():
        return rng.choice(
            [rng.choice(_DURATIONS), str(round(rng.expovariate(0.05), 5))]
        )

    return {
        "case_id": rng.choice(_IDS),
        "queue": rng.choice([f"queue-{tier}-review@example.com ", "QUEUE", None]),
        "category": rng.choice(
            [f" {tier.upper()} Investigation Review - Regional", "Other", None]
        ),
        **{
            name: random_duration()
            for name in ("transfer_to_review", "in_review", "time_to_close")
        },
        "case_create_date": rng.choice(_DATES),
        "case_transfer_date": rng.choice(_DATES),
    }


def _random_review(rng):
    return {
        "comment_text": rng.choice(COMMENTS),
        "reviewed_tag": rng.choice(
            ["#Tool_error", "#tool_error", "Other comments", None]
        ),
        "reviewed_at": _random_timestamp(rng),
    }


def _random_grid(rng, headers, make_row, n_rows):
    """Generate a header and rows, some truncated, with shuffled, duplicate or missing columns."""
    columns = rng.sample(list(headers), len(headers) - (rng.random() < 0.15))
    rows = [
        [row.get(column) for column in columns] + [7]
        for row in map(make_row, [rng] * n_rows)
    ]
    header = [headers[column] + rng.choice(["", " "]) for column in columns]
    extra_column = rng.choice(["Touches", header[0]])
    return [
        header + [extra_column],
        *(row[: rng.choice([99] * 8 + [0, 3])] for row in rows),
    ]


def _random_csv(rng, headers, make_row):
    return csv_bytes(
        _random_grid(rng, headers, make_row, rng.choice([0, 30, 30, 40])),
        rng.choice(["\n", "\r\n"]),
        rng.choice(["utf-8", "utf-8-sig"]),
        rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )


def _random_workbook(rng):
    def random_typed_listing(rng):
        cells = [
            12.0,
            0.1,
            46_300.4,
            1.5,
            3e6,
            1e22,
            True,
            RawCellXml('t="e"><v>#NUM!</v>'),
        ]
        override = {
            rng.choice(["case_id", "queue", "case_create_date"]): rng.choice(cells)
        }
        return (
            _random_listing(rng)
            | override
            | {"time_to_close": rng.choice([rng.random(), "7", False])}
        )

    def random_sheet():
        rows = _random_grid(
            rng, QUEUE_HEADERS, random_typed_listing, rng.choice([0, 12, 20])
        )
        rows = [row + [None] * (11 - len(row)) for row in rows + [[]] * 6]
        rows[1] += [None, " average", "TP90", "TP99"]
        rows[2] += [
            "In Review",
            RawCellXml("><f>AVERAGE(E:E)</f><v>3.5</v>"),
            4.5,
            "n/a",
        ]
        rows[3] += [rng.choice(["Time to Close ", " "]), 1.0, 2.0, 3.0]
        rows[4] += ["Transfer to Review", 1.0]
        return rows

    names = [*SHEETS[: rng.choice([3, 3, 3, 3, 2])], "resolved cases"]
    return workbook_bytes(
        {name: random_sheet() for name in rng.sample(names, len(names))}
    )


def _random_export_files(rng):
    def random_enriched_case(rng):
        return _random_case(rng) | {
            "question": 5.0,
            "enriched_category": rng.choice(_CATEGORIES),
        }

    enriched_headers = CASE_HEADERS | {"enriched_category": "Enriched Category"}
    malformed_csvs = [
        b"",
        b"\r\n",
        "Case ID\n1".encode("utf-16"),
        b'Case ID\n"1',
        b"Case ID\n1,2",
    ]
    files = [
        ("drop/notes", "notes.txt", b"hello"),
        ("drop/notes", "cleaned_report.xlsx", b""),
    ]
    files += [
        ("drop/bad", f"case_data_{i}.csv", body)
        for i, body in enumerate(malformed_csvs)
    ]
    files += [("drop/bad", "review_queue_.xlsx", _random_workbook(rng)[:900])]
    for folder in ["drop/a", "drop/A", "drop/b", "drop/c", "drop/d"]:
        for week in "123":
            files += [
                (
                    folder,
                    f"case_data_{week}.csv",
                    _random_csv(rng, CASE_HEADERS, _random_case),
                ),
                (
                    folder,
                    f"resolution_data_{week}.csv",
                    _random_csv(rng, RESOLUTION_HEADERS, _random_resolution),
                ),
                (folder, f"review_queue_{week}.xlsx", _random_workbook(rng)),
            ]
        files += [
            (folder, "Case_Data_9.csv", b"a\n1"),
            (folder, "case_data_9.csv.tmp", b"a"),
        ]
    sheets = {
        "Cases": _random_grid(rng, enriched_headers, random_enriched_case, 40),
        "Notes": [["ignored"]],
    }
    files += [("drop/x", "enriched.xlsx", workbook_bytes(sheets))]
    files += [
        (
            f"drop/{name}",
            "enriched.csv",
            _random_csv(rng, enriched_headers, random_enriched_case),
        )
        for name in "yz"
    ]
    rng.shuffle(files)
    return [
        dict(
            zip(
                SCHEMAS["export_files"],
                (file_id, *path, datetime(2026, 11, rng.randint(1, 3)), body),
            )
        )
        for file_id, (*path, body) in enumerate(files)
    ]
