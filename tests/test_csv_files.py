"""Tests for reading a single large CSV file in parallel."""

import csv
import random

import pytest

from casetally.errors import InputError
from casetally.sources.csv_files import read_csv
from casetally.sources.inputs import ExportFolder
from tests.support.compare import collect_rows, spark_settings
from tests.support.files import csv_bytes


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(body):
        (tmp_path / "file.csv").write_bytes(body)
        header, records_df = read_csv(spark, str(tmp_path / "file.csv"))
        return [header, *(fields for _, fields in sorted(collect_rows(records_df)))]

    return write_and_read


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_and_order_are_preserved_across_splits(
    spark, read, as_if_large, line_end
):
    rng = random.Random(2)
    fragments = ["a", "é👍", ",", '"', "\n", "\n\n", "\r\n", " ", "007"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in "abc"]
        for _ in range(2_000)
    ]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert (
            read(csv_bytes([[], *rows[:9], [], *rows[9:]], line_end, "utf-8-sig"))
            == rows
        )


def test_quotes_inside_unquoted_fields_are_literal(spark, read, as_if_large):
    rng = random.Random(2)
    fields = ['5" pipe', 'a""b', '"x\n"', '"\n,""\n"y"', '","', "plain"]
    text = "".join(",".join(rng.choices(fields, k=3)) + "\n" for _ in range(300))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert read(text.encode()) == list(csv.reader(text.splitlines(True)))


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        ("a,b\n".encode("utf-16"), "invalid UTF-8"),
        (b'a,b\n1,"2\n3,4\n', "unclosed quote"),
        (b"\n\r\n", "no header"),
        (b"a,b\n1,2,3\n", "record longer than header"),
        (b'a,b\n5",2,3\n', "record longer than header"),
        (b'a,b\n5","2\n', "unclosed quote"),
        (b"a,b\r1,2\r", "lines must end in"),
    ],
)
def test_malformed_files_raise_input_error(read, body, complaint):
    with pytest.raises(InputError, match=complaint):
        read(body)


def test_headers_are_mapped_once_and_extra_column_types_are_inferred(spark, tmp_path):
    rows = [
        [" Case ID", "Case ID", "gap", "Touches", ""],
        ["007", "8", "NA", "3", "x"],
        ["010"],
    ]
    (tmp_path / "case_data_1.csv").write_bytes(csv_bytes(rows))
    cases_df = ExportFolder(spark, str(tmp_path), infer_types=True).cases()
    assert cases_df.columns == [
        "row_no",
        "case_id",
        "Case ID.1",
        "gap_",
        "Touches",
        "Unnamed: 4",
    ]
    sorted_df = cases_df.orderBy("row_no").drop("row_no")
    assert collect_rows(sorted_df) == [
        ("007", "8", None, 3, "x"),
        ("010", None, None, None, None),
    ]
