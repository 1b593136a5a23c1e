"""Queries that run each text operator on its full table with production settings.

Large outputs such as token ids are reduced to counts and digests for comparing runs or
implementations. Call the operators directly for the full output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import (
    bpe,
    decontamination,
    html_extraction,
    importance,
    jaccard,
    language,
    neighbours,
    packing,
    pii,
    quality,
    secret_scan,
)
from casetally.llm.frames import stored
from casetally.llm.pii_candidates import KINDS
from casetally.llm.pii_examples import generate_synthetic_examples
from casetally.llm.quality_signals import compute_text_signals
from casetally.llm.vocabulary import load_vocabulary
from casetally.sources.tables import read_table, repartition_for_parallelism

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify each document's language, with 20% ``held_out`` from training to measure accuracy."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    docs = _documents(spark, tables_dir).withColumn("held_out", held_out)
    model = language.train(docs.filter(~docs.held_out))
    predictions = language.identify_languages(docs, model, keep=["doc_id", "held_out"])
    return predictions.withColumn("n_segments", F.size("segments")).drop("segments")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the PII spans detected in each document."""
    detector = pii.train(generate_synthetic_examples(spark))
    detections = pii.find_personal_data(_documents(spark, tables_dir), detector)
    return _build_span_report(
        detections, F.filter("spans", lambda span: span.base), KINDS
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count and digests of its ids and decoded text."""
    tokenized = bpe.round_trip(
        _documents(spark, tables_dir), load_vocabulary("word_bpe_49k.json")
    )
    return tokenized.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(_documents(spark, tables_dir), with_ids=False)


def packed_pieces(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Return one row per piece, with its document and sequence positions and token id checksum."""
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    pieces = packing.split_into_pieces(
        docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack_sequences(
        pieces if with_ids else pieces.drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes its source's calibrated rules."""
    docs = _documents(spark, tables_dir)
    signals = stored(
        compute_text_signals(docs, keep=["doc_id", "source"]), "text-signals"
    )
    policy = quality.calibrate(signals, read_table(spark, tables_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_quality_policy(signals, policy).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by", "own_guarantee"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the credential spans detected in each document."""
    detections = secret_scan.find_secrets(_documents(spark, tables_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _build_span_report(
        detections, F.filter("spans", lambda span: span.kind.isin(kinds)), kinds
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = repartition_for_parallelism(
        read_table(spark, tables_dir, "pages"), "page_id"
    )
    texts = html_extraction.extract_text(pages, html_extraction.learn_wrappers(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search the full table for the 20 nearest neighbours of every 20th embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    beam_width = neighbours.tune_beam_width(index, queries, k=20)
    n_probes = neighbours.tune_probes(index, queries, k=20)
    return neighbours.search(index, queries, k=20, beam=beam_width, probes=n_probes)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate class."""
    return jaccard.near_duplicate_classes(_documents(spark, tables_dir))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark and summarise the matched items."""
    docs = _documents(spark, tables_dir)
    benchmark = read_table(spark, tables_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).documents.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def importance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in the 5% sample."""
    docs = _documents(spark, tables_dir)
    target = read_table(spark, tables_dir, "benchmark")
    ranked = importance.sample_by_weight(
        importance.compute_importance_weights(docs, importance.fit(docs, target))
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, tables_dir, "documents"), "doc_id"
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the base-rule spans, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
