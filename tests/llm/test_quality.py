"""Tests for text signals against a Python reference, and for the calibrated cutoffs' guarantee."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casetally.llm import quality, queries
from casetally.llm.quality_signals import SIGNALS, compute_text_signals
from casetally.sources.tables import read_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    split_words,
)


def plain_signals(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (len(words), sum(map(len, words)), n_symbols, len(lines) - len(set(lines)))
    return *counts, len(repeated), sum(map(str.isupper, text))


@pytest.fixture
def scored(spark):
    """Labelled signals where bad documents, and a third of good ``code`` ones, are symbol-heavy."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 1500 THEN 'code' WHEN id < 1550 THEN 'rare' WHEN id < 20000 THEN 'web' END"
        " AS source",
        "int(id % 5 > 0) AS quality",
        "IF(quality = 0 OR source = 'code' AND id % 3 = 0, 60, id % 3) AS n_symbols",
        *("100 AS n_words", "500 AS word_chars"),
        *("0 AS n_dup_lines", "0 AS n_repeat_words", "0 AS n_capitals"),
    )


def test_signals_match_python_reference(frame):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab#É  \n\r", k=rng.randrange(60))) for _ in range(300)
    ]
    long_text = " ".join(str(rng.randrange(60)) for _ in range(200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        long_text,
        "x " * 100_000,
    ]
    result = compute_text_signals(frame(texts, "N_WORDS"), keep=["doc_id", "N_WORDS"])
    assert result.columns == ["doc_id", *SIGNALS]
    rows = collect_by_id(result)
    assert [rows[i][1:] for i in range(len(texts))] == list(map(plain_signals, texts))


def test_binomial_tail_is_exact(spark):
    cases = spark.createDataFrame(
        [(0, 0), (0, 59), (1, 1), (3, 40), (20, 900)], "k long, n long"
    )
    for k, n, tail in cases.select(
        "*", quality.binomial_tail(cases.k, cases.n, 0.05)
    ).collect():
        expected = sum(
            math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)
        )
        assert tail == pytest.approx(expected, rel=1e-9)


def test_cutoff_is_skipped_for_stratum_with_high_false_rejection_rate(scored):
    verdicts = quality.apply_quality_policy(scored, quality.calibrate(scored, scored))
    keep_rates = verdicts.groupBy("source", "quality", "own_guarantee").agg(
        F.expr("avg(int(kept))")
    )
    assert {row[:3]: row[3] for row in keep_rates.collect()} == {
        **{
            (source, label, True): label for source in ("web", None) for label in (0, 1)
        },
        **{("rare", label, False): 1 for label in (0, 1)},
        **{("code", label, True): 1 for label in (0, 1)},
    }


def reference_levels(holdout, cutoffs, max_false_reject_rate=0.05, alpha=0.05):
    """Select each source's level by sequential testing, splitting alpha over unfinished sources."""

    def count_errors(rows, level):
        limits = [cutoff.limit for cutoff in cutoffs[:level]]
        outcomes = [
            (row.quality, row.n_symbols / 100 >= min(limits, default=2)) for row in rows
        ]
        return outcomes.count((1, True)), outcomes.count((0, False))

    def p_value(rows, level):
        n = sum(row.quality for row in rows)
        k = count_errors(rows, level)[0]
        return sum(
            math.comb(n, i)
            * max_false_reject_rate**i
            * (1 - max_false_reject_rate) ** (n - i)
            for i in range(k + 1)
        )

    rows_by_source = defaultdict(list)
    for row in holdout:
        rows_by_source[row.source].append(row)
    certified = {
        source: 0
        for source, rows in rows_by_source.items()
        if p_value(rows, 0) <= alpha
    }
    for _ in range(len(certified) * len(cutoffs)):
        unfinished = [
            source for source in certified if certified[source] < len(cutoffs)
        ]
        for source in unfinished:
            if p_value(rows_by_source[source], certified[source] + 1) <= alpha / len(
                unfinished
            ):
                certified[source] += 1
    return {
        source: min(
            range(max_level + 1),
            key=lambda level: sum(count_errors(rows_by_source[source], level)),
        )
        for source, max_level in certified.items()
    }


def test_calibration_matches_per_source_reference(spark, scored):
    """Sources increase in size, and every fourth has some good documents with many symbols."""
    df = scored.filter("doc_id < 9000").withColumn(
        "source", F.expr("int(sqrt(doc_id / 10))")
    )
    bad_expr = "IF(doc_id % 3 = 0, 30, 90)"
    good_expr = "IF(source % 4 = 0 AND doc_id % 7 = 0, 30, 1)"
    df = df.withColumn("n_symbols", F.expr(f"IF(quality = 0, {bad_expr}, {good_expr})"))
    policy = quality.calibrate(df, df)
    levels = reference_levels(
        df.filter("pmod(xxhash64(doc_id), 3) > 0").collect(), policy.cutoffs
    )
    assert dict(policy.strata.select("stratum", "level").collect()) == levels
    assert set(levels.values()) == {0, 1, 2}
    for row in quality.apply_quality_policy(df, policy).collect():
        active_cutoffs = policy.cutoffs[: levels.get(row.source, 0)]
        assert row.kept == all(
            row.n_symbols / 100 < cutoff.limit for cutoff in active_cutoffs
        )


def test_small_symbol_heavy_source_keeps_its_good_documents(scored):
    predicate = "doc_id BETWEEN 2000 AND 2399"
    overrides = {
        "source": f"IF({predicate}, 'maths', source)",
        "n_symbols": f"IF({predicate}, 60, n_symbols)",
    }
    df = scored.withColumns({name: F.expr(expr) for name, expr in overrides.items()})
    verdicts = quality.apply_quality_policy(df, quality.calibrate(df, df))
    assert verdicts.filter("source = 'maths' AND quality = 1 AND kept").count() == 320


def test_empty_tables(scored):
    empty_df = scored.limit(0)
    policy = quality.calibrate(empty_df, empty_df)
    assert (
        not policy.cutoffs
        and quality.apply_quality_policy(empty_df, policy).count() == 0
    )


@pytest.mark.parametrize("labelled", ["false", "doc_id BETWEEN 2000 AND 2060"])
def test_insufficient_labels_certify_no_strata_even_when_duplicated(scored, labelled):
    duplicated = scored.filter(labelled).withColumn(
        "kept", F.explode(F.sequence(F.lit(0), F.lit(30)))
    )
    labels = duplicated.withColumn("quality", F.expr("IF(kept = 0, NULL, quality)"))
    policy = quality.calibrate(duplicated, labels)
    assert (policy.n_strata, policy.strata.count()) == (0, 0)
    assert (
        quality.apply_quality_policy(duplicated, policy).filter("kept").count()
        == duplicated.count()
    )


def test_quality_verdicts_on_sample_corpus(spark, sample_dir, sample_docs):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(compute_text_signals(docs))
    )
    rows = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    for doc_id, doc in sample_docs.items():
        counts = plain_signals(doc["text"])[:5]
        assert rows[doc_id][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)


def test_unstratified_calibration_separates_good_and_bad_documents(spark, sample_dir):
    docs, labels = read_tables(spark, sample_dir, "documents", "labels")
    signals = compute_text_signals(docs)
    rows = collect_by_id(
        quality.apply_quality_policy(
            signals, quality.calibrate(signals, labels, stratum=None)
        )
    )
    passing = [
        label for label in labels.collect() if not rows[label.doc_id].base_failed
    ]
    assert sum(
        rows[label.doc_id].kept == label.quality for label in passing
    ) >= 0.98 * len(passing)
