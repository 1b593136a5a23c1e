"""Tests that column profiles are exact for any batch size and that task size stays bounded."""

import re

import pytest

from casetally.plans.cases import quality
from tests.support.compare import assert_same_rows, make_df, spark_settings


@pytest.mark.parametrize("rows", [10**8, 10**9])
def test_partition_count_scales_with_table_size(spark, capsys, rows):
    cases_df = spark.range(rows).selectExpr(
        "string(id) AS case_id", "hex(id) AS question"
    )
    quality.column_profile({"cases": cases_df}).explain()
    shuffles = re.findall(
        r"(?:value|folded)#\d+, (\d+)\), (\w+)", capsys.readouterr().out
    )
    assert all(
        2 * rows / int(n_partitions) <= 2_000_000 for n_partitions, _ in shuffles
    )
    # Values are shuffled once, into partitions that adaptive query execution cannot coalesce.
    assert [origin for _, origin in shuffles] == ["REPARTITION_BY_NUM"]


@pytest.mark.parametrize("batch_bytes", [1, 100, 2**20])
def test_counts_are_exact_across_batches(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(quality, "BATCH_BYTES", batch_bytes, raising=False)
    rows = [
        ("ann", "İİİ", None),
        ("Ann", " ", None),
        (" ANN\xa0", "\t", None),
        ("Bob", "NA", None),
        ("BOB", "NA ", None),
        ("", None, None),
    ]
    cases_df = spark.createDataFrame(
        rows * 5, "login string, note string, site string"
    ).coalesce(2)
    tables = {"cases": cases_df, "none": cases_df.select("login").limit(0)}
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_same_rows(
            quality.column_profile(tables),
            [
                ("cases", "login", 30, 0, 5, 5, 0, 6, 3, 5),
                # Lowercased, "İİİ" has six code points, but max_length uses the original value.
                ("cases", "note", 30, 5, 10, 5, 5, 5, 3, 3),
                ("cases", "site", 30, 30, 0, 0, 0, 0, 0, None),
                ("none", "login", 0, 0, 0, 0, 0, 0, 0, None),
            ],
        )


def test_column_names_are_treated_literally(spark):
    cases_df = make_df(spark, "Note.1 row_no a`b value", [("x", 1, "yy", "zzz")])
    assert_same_rows(
        quality.column_profile({"cases": cases_df}).select("column_name", "max_length"),
        [("Note.1", 1), ("a`b", 2), ("value", 3)],
    )


def test_invalid_utf8_values_remain_distinct(spark):
    # The malformed strings are synthetic test data.
    cases_df = spark.sql(
        "SELECT string(col1) AS note FROM VALUES (X'61FF'), (X'61FE'), (X'61FF')"
    )
    profile_df = quality.column_profile({"cases": cases_df})
    assert_same_rows(profile_df.select("row_count", "distinct_count"), [(3, 2)])
