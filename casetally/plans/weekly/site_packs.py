"""CSV exports of regional cases for spreadsheet users, with one directory (pack) per site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import empty_to_null, normalize_text
from casetally.sources import filesystem
from casetally.sources.sinks import CSV_OPTIONS

UNKNOWN_PACK = "unknown"
_MAX_FOLDER_NAME_LENGTH = 60


def publish_packs(regional_df: DataFrame, path: str) -> DataFrame:
    """Overwrite all packs under ``path`` and return a DataFrame that reads them back.

    Small sites are written to a single file; large sites are split across multiple files.
    """
    output_df = regional_df.withColumn("pack", _pack_key()).withColumn(
        "pack", _sanitize_folder_name(F.col("pack"))
    )
    writer = output_df.hint("rebalance", "pack").write.partitionBy("pack")
    writer.options(partitionOverwriteMode="static", **CSV_OPTIONS).csv(
        path, mode="overwrite"
    )
    reader = regional_df.sparkSession.read.schema(output_df.schema).options(
        **CSV_OPTIONS
    )
    return reader.csv(filesystem.escape_glob(path), mode="FAILFAST").drop("pack")


def build_manifest(df: DataFrame) -> DataFrame:
    """Compute control totals per pack so recipients can verify that no rows or text were lost."""
    return df.groupBy(_pack_key().alias("pack")).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_invalid").alias("invalid_count"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        F.expr("sum(coalesce(length(question), 0)) AS question_chars"),
        F.expr("sum(coalesce(length(advisor_comments), 0)) AS comment_chars"),
    )


def _pack_key() -> Column:
    return F.coalesce(empty_to_null(normalize_text("site")), F.lit(UNKNOWN_PACK))


def _sanitize_folder_name(pack: Column) -> Column:
    """Return a filesystem-safe name, appending a hash to modified names to avoid collisions."""
    safe_name = F.substring(
        F.regexp_replace(pack, "[^a-z0-9 -]", "_"), 1, _MAX_FOLDER_NAME_LENGTH
    )
    return F.when(safe_name == pack, pack).otherwise(
        F.concat_ws("_", safe_name, F.hex(F.xxhash64(pack)))
    )
