"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from casetally.llm import packing, queries
from casetally.llm.frames import stored
from tests.llm.support import EDGE_CASE_TEXTS, load_reference_tokenizer, split_words


def stage_results(spark, docs, tables_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = stored(stage(spark, docs, tables_dir), name)
        assert name == "packing" or docs.dtypes == input_dtypes
        results[name] = docs.collect()
    return results


def test_every_stage_takes_effect_with_edge_case_rows(spark, sample_dir, sample_docs):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    # The password is a dummy test value.
    prose = (
        " ".join(f"the thing{i} with" for i in range(40)) + " password=not-a-real-one"
    )
    edge_rows = [(None, text, None, None, None) for text in [*EDGE_CASE_TEXTS, prose]]
    edge_rows.append(
        (-1, " ".join(f"the item{i} with" for i in range(60_000)), "en", None, None)
    )
    docs = docs.union(docs.filter("doc_id < 50")).union(
        spark.createDataFrame(edge_rows, docs.schema)
    )
    # Use a single source because the sample has too few labels to certify a cutoff per source.
    docs = docs.withColumn("source", F.lit("web"))
    colliding_columns = (
        "row",
        "id",
        "identity",
        "kept",
        "score",
        "spans",
        "length",
        "a.b",
    )
    results = stage_results(
        spark,
        docs.selectExpr("*", *(f"1 AS `{c}`" for c in colliding_columns)),
        sample_dir,
    )
    quality_passed, language_passed, deduped, redacted, packed = results.values()

    assert 0.75 * len(sample_docs) < len(quality_passed) < 0.95 * len(sample_docs)
    assert all(
        len(split_words(row.text)) >= 50 and row.text.count("&&&") < 20
        for row in quality_passed
    )
    assert len(language_passed) >= 0.99 * len(quality_passed)
    assert (
        0.75 * len(language_passed) < len({row.text for row in deduped}) == len(deduped)
    )
    assert len(deduped) < len({row.text for row in language_passed})
    secret_re = re.compile("token =|password=")
    assert any(secret_re.search(row.text) for row in deduped) and len(redacted) == len(
        deduped
    )
    assert all(
        not secret_re.search(row.text) and row.n_chars == len(row.text)
        for row in redacted
    )
    assert {row.doc_id for row in packed} == {row.doc_id for row in deduped} >= {-1}


def test_output_decodes_to_redacted_text(spark, tmp_path):
    # The password is a dummy test value.
    prose = " ".join(f"the thing{i} with" for i in range(40))
    text = f"{prose} password=not-a-real-one"
    docs = spark.createDataFrame(
        [(1, text, "en", "web")], ["doc_id", "text", "lang", "source"]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    redacted = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path))
    assert redacted.columns == docs.columns

    [sequence] = packing.sequences(corpus_pipeline.run(spark, str(tmp_path))).collect()
    token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
    decoded = load_reference_tokenizer("byte_bpe_50k.json").decode(token_ids[:-1])
    assert (
        decoded == redacted.first().text
        and prose in decoded
        and "not-a-real" not in decoded
    )


def test_quality_stage_matches_quality_verdicts_query(spark, sample_dir, as_if_large):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    filtered = corpus_pipeline.keep_good_quality(spark, docs, sample_dir)
    expected = queries.quality_verdicts(spark, sample_dir).filter("kept")
    assert {row.doc_id for row in filtered.collect()} == {
        row.doc_id for row in expected.collect()
    }


def test_drops_documents_without_a_dominant_language(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    mixed = (
        "the with that from " * 9
        + "und nicht für sich " * 9
        + "pour dans avec une " * 9
    )
    extra_rows = [
        (-1, mixed, None),
        (-2, "1 2 3", "en"),
        (-3, None, None),
        (-4, "the with that", None),
    ]
    docs = docs.union(spark.createDataFrame(extra_rows, docs.schema))
    filtered = corpus_pipeline.keep_clear_language(spark, docs, sample_dir)
    assert [row.doc_id for row in filtered.filter("doc_id < 0").collect()] == [-4]


def test_empty_input_produces_empty_output(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
