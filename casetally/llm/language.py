"""Word-level language identification, with support for code-switched documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm import crf
from casetally.llm.batches import (
    SLICE_BYTES,
    list_array,
    map_column,
    parent_indices,
    run_starts,
    to_python_strings,
)
from casetally.llm.frames import column, stored, text_or_empty
from casetally.llm.word_features import split_words

UNDETERMINED = "und"


def train(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_passages: int = 12_000,
    passage_chars: int = 160,
) -> crf.LanguageCrf:
    """Fit a CRF on at most ``max_passages`` labelled passages of ``passage_chars`` characters.

    The sample is stratified with an equal quota per language, and passages are selected by text
    hash from any position in a text. Duplicates count once. Rows with no label or no letters are
    skipped; if none remain, the model predicts ``und`` for every text.
    """
    rows = docs.select(text_or_empty(text), column(label).cast("string")).toDF(
        "text", "lang"
    )
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", F.xxhash64("text"))
    lang_counts = rows.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    # The sample cannot contain more languages than passages.
    lang_counts = stored(
        lang_counts.orderBy(F.desc("texts"), "lang").limit(max_passages),
        "language-sizes",
    )
    quota = max_passages // max(lang_counts.count(), 1)

    sampled_docs = rows.join(F.broadcast(lang_counts), "lang").filter(
        f"pmod(draw, texts) < {2 * quota + 16}"
    )
    n_passages = f"ceil(length(text) / {passage_chars})"
    passage_numbers = f"sequence(1, least({n_passages}, ceil({2 * quota} / texts)))"
    start = f"1 + {passage_chars} * pmod(shiftright(draw, 20) + turn, {n_passages})"
    passages_expr = f"transform({passage_numbers}, turn -> substring(text, {start}, {passage_chars}))"
    passages = sampled_docs.selectExpr(
        "lang", f"posexplode({passages_expr}) AS (turn, passage)"
    ).distinct()
    lang_window = Window.partitionBy("lang").orderBy("turn", F.xxhash64("passage"))
    sample = passages.withColumn("n", F.row_number().over(lang_window)).filter(
        F.col("n") <= quota
    )
    sample = sorted(sample.select("passage", "lang").collect())
    return crf.fit([row.passage for row in sample], [row.lang for row in sample])


def identify_languages(
    docs: DataFrame,
    model: crf.LanguageCrf,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of every word, using only the text column and without a shuffle.

    Returns the ``keep`` columns followed by these, which replace any columns of the same name:

    - ``lang_pred``: the language with the highest expected letter count, with ties broken by name
    - ``score``: that language's expected fraction of the letters, from 0 to 1
    - ``segments``: runs of words in one language (``lang``, ``start``, ``end`` in code points)

    A text that is null or has no letters is labelled ``und``, with score 0 and no segments.
    Duplicate rows are preserved. Empty input gives empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def init_worker():
        worker_model = crf.LanguageCrf(**broadcast_params.value)
        return lambda texts: _identify_batch(worker_model, to_python_strings(texts))

    fields = (
        "lang_pred string, score double, "
        "segments array<struct<lang: string, start: int, end: int>>"
    )
    slice_bytes = SLICE_BYTES * 4 // max(len(model.languages), 4)
    return map_column(docs, text_or_empty(text), keep, fields, init_worker, slice_bytes)


def _identify_batch(model: crf.LanguageCrf, texts: list[str]) -> list:
    words = split_words(texts)
    if not model.languages or not len(words.starts):
        return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
    posteriors = model.word_posteriors(words)
    n_words = np.diff(words.offsets)
    expected_letters = np.zeros((len(texts), len(model.languages)))
    nonempty_idx = np.flatnonzero(n_words)
    # Weight words by length, since scripts without spaces produce few, long words.
    weighted_posteriors = (
        posteriors * (words.ends - words.starts).astype(np.float32)[:, None]
    )
    expected_letters[nonempty_idx] = np.add.reduceat(
        weighted_posteriors, words.offsets[nonempty_idx], dtype=float
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])
    predicted_idx = np.where(
        n_words > 0, expected_letters.argmax(axis=1), len(model.languages)
    )
    score = (
        expected_letters.max(axis=1) / np.maximum(expected_letters.sum(axis=1), 1)
    ).round(4)

    labels = posteriors.argmax(axis=1)
    first_word = run_starts(parent_indices(words.offsets), labels)
    last_word = np.append(first_word[1:], len(labels)) - 1
    bounds = (
        words.starts[first_word].astype(np.int32),
        words.ends[last_word].astype(np.int32),
    )
    segment_langs = lang_names.take(labels[first_word])
    segments = pa.StructArray.from_arrays(
        [segment_langs, *bounds], ["lang", "start", "end"]
    )
    return [
        lang_names.take(predicted_idx),
        score,
        list_array(segments, np.searchsorted(first_word, words.offsets)),
    ]
