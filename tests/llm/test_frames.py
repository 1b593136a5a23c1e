"""Test that materialization cleans up intermediate tables and restores session settings."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from casetally.llm.frames import stored, materialize_with_cleanup
from casetally.sources import filesystem
from casetally.sources.sinks import run_concurrently
from casetally.workspace import get_shared_folder


def tables(spark):
    return {
        entry.name for entry in filesystem.list_folder(spark, get_shared_folder(spark))
    }


def test_cleanup_keeps_only_result_and_existing_tables(spark):
    def double_ids():
        return stored(stored(existing_df, "copy").selectExpr("2 * id AS id"), "doubled")

    existing_df = stored(spark.range(5), "older")
    tables_before = tables(spark)
    result_df = materialize_with_cleanup(
        lambda: materialize_with_cleanup(double_ids, "inner").filter("id > 0"), "result"
    )
    assert [name.split("-")[0] for name in tables(spark) - tables_before] == ["result"]
    assert (
        sorted(row.id for row in result_df.collect()) == [2, 4, 6, 8]
        and existing_df.count() == 5
    )


@pytest.mark.parametrize("fault", ["no_such_column", "1 / (id - 3) AS share"])
def test_cleans_up_tables_after_planning_or_write_failure(spark, fault):
    existing_df = stored(spark.range(5), "older")
    tables_before = tables(spark)
    with pytest.raises(PySparkException):
        materialize_with_cleanup(
            lambda: stored(existing_df, "copy").coalesce(1).selectExpr(fault), "result"
        )
    assert tables(spark) <= tables_before and existing_df.count() == 5


def test_concurrent_writes_preserve_session_settings(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(setting)
    writes = {
        n: partial(stored, spark.range(8**n).repartition(2), "part") for n in range(7)
    }
    run_concurrently(spark, writes)
    assert spark.conf.get(setting) == original_value


def test_arrow_batches_are_small_unless_session_overrides_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_size():
        texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
            "repeat(string(id % 10), 10000) AS text"
        )
        return max(
            stored(texts_df.mapInArrow(get_batch_sizes, "size long"), "sizes").collect()
        ).size

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    assert get_max_batch_size() < 5 * 2**20 and spark.conf.get(setting, None) is None
    spark.conf.set(setting, "16m")
    try:
        assert get_max_batch_size() > 15 * 2**20 and spark.conf.get(setting) == "16m"
    finally:
        spark.conf.unset(setting)
