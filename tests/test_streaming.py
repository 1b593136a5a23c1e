"""Tests for live tables over multiple micro-batches, restarting the stream before each."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casetally.errors import InputError
from casetally.plans.cases.queries import enrich_cases_ignore_case
from casetally.plans.comments.queries import comment_labels
from casetally.plans.rates.queries import manager_rates
from casetally.sources.buckets import BucketedTable
from casetally.streaming.alerts import CaseBursts, OverdueCases
from casetally.streaming.counts import LabelCounts, ManagerRates, QueueAges, SiteWindows
from casetally.streaming.enrichment import CaseEnrichment
from casetally.streaming.ingest import ExportIngest
from casetally.streaming.live_table import BucketSpec
from tests.support.compare import assert_same_rows, collect_rows, read_stored_rows
from tests.support.odd_tables import to_arrow_table

NOON = datetime(2026, 11, 1, 12)
WEEK = timedelta(7)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write a batch for each input stream, then process them with a new live table instance."""

    def run_batch(table_cls, **rows_by_source):
        streams = []
        for name, rows in rows_by_source.items():
            landing_dir = tmp_path / name
            landing_dir.mkdir(exist_ok=True)
            file_no = len(list(landing_dir.iterdir()))
            pq.write_table(
                to_arrow_table(name, rows), landing_dir / f"{file_no}.parquet"
            )
            schema = spark.read.parquet(str(landing_dir)).schema
            streams.append(spark.readStream.schema(schema).parquet(str(landing_dir)))
        live_table = table_cls(spark, str(tmp_path / "live"))
        live_table.catch_up(*streams)
        return live_table

    return run_batch


@pytest.fixture
def shuffled_thirds(odd_dir):
    def split_into_batches(*names):
        rng = random.Random(4)
        tables = {name: read_stored_rows(odd_dir, name) for name in names}
        shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
        return [
            {name: rows[offset::3] for name, rows in shuffled.items()}
            for offset in range(3)
        ]

    return split_into_batches


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(params=["after one table", "after all tables"])
def crash(request, deliver, monkeypatch):
    """Like ``deliver``, but fail after a partial or full write, before the batch is committed."""

    def run_failing_batch(table_cls, **rows_by_source):
        target, method_name = (
            (BucketedTable, "rewrite")
            if "one" in request.param
            else (table_cls, "apply")
        )
        original_method = getattr(target, method_name)

        def call_then_fail(*args, **kwargs):
            original_method(*args, **kwargs)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(target, method_name, call_then_fail)
            deliver(table_cls, **rows_by_source)

    return run_failing_batch


class SmallBucketEnrichment(CaseEnrichment):
    """Enrichment with small buckets, so that corrections must locate the affected buckets."""

    keyed = {"enriched": BucketSpec(["row_no"], "row_no DIV 200")}


def test_streaming_enrichment_matches_batch_job(
    spark, odd_dir, deliver, crash, shuffled_thirds
):
    cases = sorted(read_stored_rows(odd_dir, "cases"), key=lambda row: row["row_no"])
    runs = zip([deliver, crash, deliver], shuffled_thirds("resolutions"), (0, 140, 280))
    for run, batch, start in runs:
        live_table = run(
            SmallBucketEnrichment, cases=cases[start : start + 140], **batch
        )
    expected_df = enrich_cases_ignore_case(spark, odd_dir).drop("case_id", "requester")
    assert_same_rows(live_table.result(), collect_rows(expected_df))


def test_label_counts_recover_after_crash(
    spark, odd_dir, deliver, crash, shuffled_thirds
):
    for run, batch in zip([deliver, crash, deliver], shuffled_thirds("cases")):
        live_table = run(LabelCounts, **batch)
    labels = {
        row_no: label
        for row_no, label, _ in collect_rows(comment_labels(spark, odd_dir))
    }
    cases = read_stored_rows(odd_dir, "cases")
    row_counts = Counter((c["resolver"], labels[c["row_no"]]) for c in cases)
    id_counts = Counter(
        (c["resolver"], labels[c["row_no"]]) for c in cases if c["case_id"] is not None
    )
    assert_same_rows(
        live_table.result(),
        [(*key, row_counts[key], id_counts[key]) for key in row_counts],
    )
    assert_same_rows(
        live_table.read("labelled").select("row_no", "label"), labels.items()
    )


def test_manager_rates_recover_after_crash(
    spark, odd_dir, deliver, crash, shuffled_thirds
):
    for run, batch in zip(
        [deliver, crash, deliver], shuffled_thirds("cases", "resolutions")
    ):
        live_table = run(ManagerRates, **batch)
    assert_same_rows(
        live_table.result(), collect_rows(manager_rates(spark, odd_dir).drop("sort_no"))
    )


def test_rejects_tables_with_missing_checkpoint(spark, tmp_path, deliver):
    deliver(SiteWindows, cases=[{"row_no": 1}])
    copytree(tmp_path / "live", tmp_path / "copy", ignore=ignore_patterns("_stream"))
    with pytest.raises(InputError, match="lost their checkpoint"):
        SiteWindows(spark, str(tmp_path / "copy")).catch_up()


@pytest.mark.parametrize(
    ("kind", "table"),
    [(CaseEnrichment, "enriched"), (OverdueCases, "alerts"), (QueueAges, "listings")],
)
def test_small_batch_rewrites_few_existing_files(tmp_path, deliver, kind, table):
    def ingest_weeks(*weeks):
        rows = [
            {"row_no": n * 10**6, "case_id": f"{n}000000", "sheet": "Resolved Cases"}
            | {"case_date": str(NOON + n * WEEK), "resolved_at": NOON + (n + 3) * WEEK}
            for n in weeks
        ]
        sources = ["review_queue"] if kind is QueueAges else ["cases", "resolutions"]
        deliver(kind, **dict.fromkeys(sources, rows))
        return set((tmp_path / "live" / table).rglob("*.parquet"))

    files_before = ingest_weeks(*range(20))
    files_after = ingest_weeks(20)
    assert (
        len(files_before) > 15
        and len(files_before - files_after) <= 2
        and files_after - files_before
    )


def test_late_cases_update_their_event_time_windows(deliver):
    columns = "row_no site case_date gap"
    deliver(
        SiteWindows,
        cases=make_records(columns, (1, "North", "11/7/2026"), (2, " ", "2027-06-01")),
    )
    late_cases = make_records(
        columns, (3, " north", "2026-11-01 23:59", "invalid andon"), (4, "north", "?")
    )
    live_table = deliver(SiteWindows, cases=late_cases)

    def make_window_rows(site, start_date, count, *metrics):
        return [(site, start_date + timedelta(days), *metrics) for days in range(count)]

    expected = [
        *make_window_rows("north", date(2026, 10, 26), 6, 1, 1, 1.0),
        *make_window_rows("north", date(2026, 11, 1), 1, 2, 1, 0.5),
        *make_window_rows("north", date(2026, 11, 2), 6, 1, 0, 0.0),
        *make_window_rows(None, date(2027, 5, 26), 7, 1, 0, 0.0),
    ]
    assert_same_rows(live_table.result(), expected)
    assert collect_rows(live_table.read("undated").select("row_no")) == [(4,)]


def test_relisted_case_is_removed_from_previous_age_group(deliver):
    columns = "row_no sheet case_id in_review"
    unassigned = "Unassigned Cases"
    resolved = "Resolved Cases"
    first_batch = make_records(
        columns,
        (1, unassigned, "1", "5"),
        (9, resolved, "2", "x"),
        (3, unassigned, "N/A", "5"),
    )
    live_table = deliver(QueueAges, review_queue=first_batch)
    assert_same_rows(
        live_table.result(), [(unassigned, "0-10", 1), (resolved, "<0 or (blank)", 1)]
    )

    second_batch = make_records(
        columns,
        (7, resolved, " 1", "25"),
        (2, unassigned, "2", "5"),
        (8, "Old", "1", "5"),
    )
    live_table = deliver(QueueAges, review_queue=second_batch)
    assert_same_rows(
        live_table.result(), [(resolved, "20-30", 1), (resolved, "<0 or (blank)", 1)]
    )


def test_bursts_span_batches_and_are_written_once(deliver, crash):
    def at_minute(minutes):
        return NOON + timedelta(minutes=minutes)

    def make_cases(*rows):
        return make_records(
            "requester received_at gap",
            *((login, at_minute(m), *gap) for login, m, *gap in rows),
        )

    deliver(
        CaseBursts,
        cases=make_cases(("ann", 0), ("ANN ", 30), ("bob", 0), ("bob", 0), ("cy", 60)),
    )
    second_batch = make_cases(
        ("ann", 60, "Invalid Andon"), ("bob", 61), *[("N/A", 61)] * 3
    )
    live_table = deliver(CaseBursts, cases=second_batch)
    assert collect_rows(live_table.result()) == [
        ("ann", at_minute(0), at_minute(60), 3, 1)
    ]
    assert live_table.read("closed").isEmpty()

    crash(CaseBursts, cases=make_cases(("ann", 75), *[("ann", 105.01)] * 3))
    live_table = deliver(CaseBursts, cases=[])
    expected = [
        ("ann", at_minute(0), at_minute(75), 4, 1),
        ("ann", at_minute(105.01), at_minute(105.01), 3, 0),
    ]
    assert_same_rows(live_table.result(), expected)
    assert live_table.read("closed").count() == 1


def test_alerts_fire_on_event_time_and_are_retracted_by_late_resolutions(
    deliver, crash
):
    def make_resolutions(*rows):
        return make_records(
            "case_id resolved_at",
            *((case_id, NOON + timedelta(days)) for case_id, days in rows),
        )

    def make_cases(*ids):
        return make_records(
            "row_no case_id case_date",
            *((int(case_id), case_id, str(NOON)) for case_id in ids),
        )

    def run_alerts(**rows_by_source):
        return sorted(
            row[0]
            for row in collect_rows(deliver(OverdueCases, **rows_by_source).result())
        )

    assert (
        run_alerts(
            cases=make_cases("1", "2", "3", "4"),
            resolutions=make_resolutions(("1", 7), ("5", 0)),
        )
        == []
    )
    crash(
        OverdueCases,
        cases=make_cases(" 5"),
        resolutions=make_resolutions((None, 8), ("2", -0.1)),
    )
    assert run_alerts(cases=make_cases("6"), resolutions=[]) == [2, 3, 4, 6]
    assert run_alerts(
        cases=[], resolutions=make_resolutions(("3 ", 6.9), ("4", 7.1), ("06", 1))
    ) == [2, 4, 6]


def test_exports_load_once_and_late_older_file_is_not_marked_latest(deliver):
    columns = "file_id folder file_name modified_at body"
    day = timedelta(1)
    first_batch = make_records(
        columns,
        (1, "a", "case_data_2.csv", NOON, b"Case ID\n1\n2"),
        (2, "a", "resolution_data_2.csv", NOON, b"Case ID\n3"),
        (3, "a", "notes.txt", NOON, b"hello"),
    )
    second_batch = make_records(
        columns,
        (4, "a", "case_data_1.csv", NOON - day, b"Case ID\n4"),
        (5, "a", "resolution_data_3.csv", NOON + day, b'"'),
    )
    deliver(ExportIngest, export_files=first_batch)
    live_table = deliver(ExportIngest, export_files=second_batch + first_batch[:1])
    expected_ledger = [
        (1, "a", "cases", "loaded", 2, True),
        (2, "a", "resolutions", "loaded", 1, False),
        (4, "a", "cases", "loaded", 1, False),
        (5, "a", "resolutions", "rejected", 0, True),
    ]
    assert_same_rows(live_table.result(), expected_ledger)
    loaded_df = live_table.read("cases").select("file_id", "record_no", "case_id")
    assert_same_rows(loaded_df, [(1, 1, "1"), (1, 2, "2"), (4, 1, "4")])
    assert collect_rows(live_table.read("quarantine").select("problem")) == [
        ("unclosed quote",)
    ]
