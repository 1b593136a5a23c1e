"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict base rules match the standard formats. Looser rules generate candidate spans, which boosted
trees score by format and context and a calibrated per-kind threshold then filters. Inference is a
single projection of built-in Spark functions, with no Python UDFs and no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.llm import boosting
from casetally.llm.frames import passthrough_columns, column, text_or_empty
from casetally.llm.pii_candidates import KINDS, find_base_spans, find_candidate_spans
from casetally.llm.spans import redact_spans, drop_nested_spans

_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, a linear margin-to-log-odds calibration and per-kind probability thresholds."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def train(
    examples: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = 50_000,
    n_trees: int = 30,
    depth: int = 5,
) -> PiiDetector:
    """Train a detector on a sample of at most ``max_candidates`` candidates from labelled texts.

    ``examples`` has ``text`` and its ground-truth ``spans``; a candidate is positive if it matches
    one exactly. A third of the texts are held out to calibrate the scores and find the lowest
    threshold per kind that meets ``min_precision``. Kinds with no such threshold use only the base
    rules.
    """
    label_sql = "exists(spans, s -> s.kind = kind AND s.start = start AND s.end = end) IS TRUE AS label"
    candidates_df = examples.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        find_candidate_spans(text_or_empty("text")).alias("offered"),
    )
    candidates_df = candidates_df.select("draw", "spans", F.inline_outer("offered"))
    sample_df = candidates_df.selectExpr(
        "draw", "start", "end", "kind", "features", label_sql
    ).dropna()
    rows = sample_df.orderBy(*sample_df.columns).limit(max_candidates).collect()
    if not rows:
        raise InputError("the examples hold nothing that looks like personal data")

    text_hashes, _, _, kinds, features, labels = map(np.array, zip(*rows))
    is_holdout = text_hashes % 3 == 0
    trees = boosting.fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], n_trees, depth
    )
    margins, kinds, labels = (
        boosting.predict_margins(trees, features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = boosting.fit_sigmoid(margins, labels)
    scores = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def find_personal_data(
    docs: DataFrame,
    detector: PiiDetector,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the detected PII ``spans`` for every row.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``score``
    and ``base`` (whether a base rule matched it). Base spans are always included; a candidate span
    is dropped if it is nested in another span. Spans are sorted by kind, then position.

    ``spans`` replaces any ``keep`` column of the same name. Texts are never truncated, and null or
    empty texts have no spans. Duplicate rows are preserved, and empty input gives empty output.
    """
    passthrough_cols = passthrough_columns(keep, ["spans", "_text", "_offered"])
    df = docs.select(*passthrough_cols, text_or_empty(text).alias("_text"))
    df = df.withColumn("_offered", find_candidate_spans(df["_text"]))

    def mark_as_base(span: Column) -> Column:
        return span.withField("score", F.lit(1.0)).withField("base", F.lit(True))

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span.kind), span.alias("span")
        )

    all_spans = F.concat(
        F.transform(find_base_spans(F.col("_text")), mark_as_base),
        _filter_candidates(detector),
    )
    spans = F.transform(
        drop_nested_spans(all_spans, always=lambda span: span.base), with_sort_key
    )
    return df.select(*passthrough_cols, F.sort_array(spans).span.alias("spans"))


def redact_personal_data(
    docs: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder like ``[EMAIL]``, keeping all rows and columns."""
    df = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
    spans_df = find_personal_data(df, detector, keep=df.columns)
    redacted = redact_spans(spans_df.text, spans_df.spans)
    output_cols = {
        name: redacted if name.lower() == text.lower() else spans_df.row[name]
        for name in docs.columns
    }
    return spans_df.select(*(value.alias(name) for name, value in output_cols.items()))


def _filter_candidates(detector: PiiDetector) -> Column:
    """Return the candidates in ``_offered`` whose probability meets their kind's threshold."""
    margin_sql = boosting.margin_sql(detector.trees, "p.features")
    score_sql = f"1 / (1 + exp(-({detector.slope:.17e} * ({margin_sql}) + {detector.intercept:.17e})))"
    span_sql = f"p.kind AS kind, p.start AS start, p.end AS end, {score_sql} AS score, false AS base"
    thresholds_sql = ", ".join(
        f"'{kind}', {threshold:.17e}" for kind, threshold in detector.thresholds.items()
    )
    scored_sql = f"transform(_offered, p -> struct({span_sql}))"
    return F.expr(
        f"filter({scored_sql}, s -> s.score >= map({thresholds_sql})[s.kind])"
    )


def _find_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest probability threshold of at least 0.5 that meets ``min_precision``."""
    for threshold in np.union1d([0.5], scores[scores > 0.5].round(3)):
        selected_labels = labels[scores >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD
