"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the input table directory. All stages but the last preserve their input columns,
including extra columns of any name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import jaccard, language, quality, secret_scan
from casetally.llm.frames import stored, materialize_with_cleanup
from casetally.llm.quality_signals import compute_text_signals
from casetally.llm.queries import packed_pieces
from casetally.operators.joins import lookup
from casetally.sources.tables import read_table, repartition_for_parallelism

MIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with thresholds calibrated on ``labels``.

    Null, empty and very short texts are dropped. Duplicate rows are all kept or all dropped.
    """
    join_key = F.struct("doc_id", "source", F.xxhash64("text")).alias("identity")
    wrapped_df = _pack_rows_as_struct(docs, "doc_id", "source", "text", join_key)
    signals_df = stored(
        compute_text_signals(wrapped_df, keep=["doc_id", "source", "identity"]),
        "text-signals",
    )
    policy = quality.calibrate(signals_df, read_table(spark, sf_dir, "labels"))
    rejected_df = (
        quality.apply_quality_policy(signals_df, policy)
        .filter("NOT kept")
        .select("identity")
        .distinct()
    )
    return lookup(wrapped_df, rejected_df, ["identity"], "left_anti").select("row.*")


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters, or where no known language covers at least half of them.

    The model is trained on the input's ``lang`` column. Without labels, any text with a letter passes.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(
        _pack_rows_as_struct(docs, "text"), model, keep=["row"]
    )
    return scored_df.filter(scored_df.score >= MIN_LANGUAGE_SHARE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster.

    Exact duplicate rows collapse to one. Null and empty texts never match, so they are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` if that column exists.

    All rows are preserved, including duplicates, and null texts remain null.
    """
    length_columns = {
        name: F.length("text").cast("long")
        for name in docs.columns
        if name == "n_chars"
    }
    return secret_scan.redact_secrets(docs).withColumns(length_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece of ``ids`` a position in a training sequence.

    :func:`casetally.llm.packing.sequences` concatenates the pieces. A null or empty text yields one
    piece containing the end-of-text token, and duplicate rows yield duplicate pieces.
    """
    return packed_pieces(docs, with_ids=True)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared folder and deleted once the next one is
    written, so the folder never holds more than two versions of the corpus.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return repartition_for_parallelism(
                read_table(spark, sf_dir, "documents"), "doc_id"
            )
        *upstream, (name, stage) = stages
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(upstream), sf_dir), name
        )

    return run_stages(STAGES)


def _pack_rows_as_struct(docs: DataFrame, *extra_columns) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with columns operators add."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)
