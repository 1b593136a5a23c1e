"""Sample the documents most similar to a target dataset, such as a benchmark or curated corpus.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023). A
document's weight is its log-likelihood ratio under two hashed n-gram models. Adding Gumbel noise
and taking the top-k scores gives a weighted sample without replacement.

Logarithms are fixed-point integers (thousandths, rounded down), and the noise is derived from a
hash of the id, so sampling is exactly reproducible under any partitioning. Text is tokenized by
:mod:`casetally.llm.plain_words`.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from casetally.errors import InputError
from casetally.llm.batches import Batches, map_column, lengths_to_offsets, slice_batches
from casetally.llm.frames import passthrough_columns, column, stored, text_or_empty
from casetally.llm.hashed_ngrams import NgramHasher
from casetally.llm.plain_words import PlainWords
from casetally.llm.selection import rank_top_n
from casetally.operators.joins import broadcast_if_small, lookup

_SCALE = 1000


class ImportanceModel(NamedTuple):
    """Log-likelihood ratios per hash bucket, for n-grams of up to ``longest_run`` words."""

    gains: list[int]
    longest_run: int


def fit(
    docs: DataFrame,
    target: DataFrame,
    max_ngram: int = 3,
    n_buckets: int = 10_000,
    text: str = "text",
) -> ImportanceModel:
    """Fit the model on n-gram counts from both tables, including repeated n-grams and rows.

    Counts use add-one smoothing, so either table may be empty. Each task emits one histogram.
    """
    raw_hist, target_hist = (
        _count_ngram_buckets(df, text, max_ngram, n_buckets) + 1
        for df in (docs, target)
    )
    ratios = target_hist * float(raw_hist.sum()) / (raw_hist * float(target_hist.sum()))
    return ImportanceModel(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], max_ngram
    )


def compute_importance_weights(
    docs: DataFrame,
    model: ImportanceModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, then ``n_words``, ``n_features`` and ``weight``, for each row.

    The new columns replace any with the same name and are 0 for null or empty text. Texts are
    never truncated, and no shuffle is required.
    """
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(
        np.array([*model.gains, 0])
    )
    max_ngram = model.longest_run

    def init_worker():
        gains = broadcast_gains.value
        hasher = NgramHasher(max_ngram, len(gains) - 1)

        def compute_batch_weights(texts: pa.Array) -> list[np.ndarray]:
            words = PlainWords(texts)
            n_words = np.diff(words.offsets)
            n_features = sum(np.maximum(n_words - i, 0) for i in range(max_ngram))
            prefix_sums = lengths_to_offsets(
                sum(map(gains.take, hasher.buckets(words)))
            )
            return [n_words, n_features, np.diff(prefix_sums[words.offsets])]

        return compute_batch_weights

    fields = "n_words long, n_features long, weight long"
    return map_column(docs, text_or_empty(text), keep, fields, init_worker)


def sample_by_weight(
    weighted: DataFrame,
    percent: int = 5,
    seed: int = 42,
    min_words: int = 20,
    key: str = "doc_id",
) -> DataFrame:
    """Add a noisy ``score`` to every row and a 1-based ``rank`` to the sampled rows.

    Expects the output of :func:`compute_importance_weights`. Samples exactly ``percent`` percent
    (rounded down) of the rows with at least ``min_words`` words. Ties are broken by the smaller
    ``key``, which must be an integer. A null key is hashed as an empty string and sorts last in
    ties. Duplicate rows are ranked separately and get consecutive ranks. The new columns replace
    any with the same name. Empty input returns no rows.
    """
    if not isinstance(weighted.select(column(key)).schema[0].dataType, IntegralType):
        raise InputError(f"the column {key} must hold integers")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty(key)), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    score = F.col("weight") + F.floor(-_SCALE * F.ln(-F.ln(uniform)))
    sort_keys = {
        "minus_score": -score,
        "lacks_id": column(key).isNull().cast("int"),
        "id": F.coalesce(column(key).cast("long"), F.lit(0)),
        "row_no": F.monotonically_increasing_id(),
    }
    scored = weighted.select(
        F.struct(*passthrough_columns(weighted.columns, ["score", "rank"])).alias(
            "row"
        ),
        (F.col("n_words") >= min_words).alias("competes"),
        *(value.alias(name) for name, value in sort_keys.items()),
    )
    scored = stored(scored, "importance-scores")
    eligible = scored.filter("competes")
    ranked = rank_top_n(eligible, list(sort_keys), percent * eligible.count() // 100)
    rows = ranked.unionByName(scored.filter("NOT competes"), allowMissingColumns=True)
    return rows.selectExpr("row.*", "-minus_score AS score", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    seed: int = 42,
    min_words: int = 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents selected by :func:`sample_by_weight`, with all columns plus ``rank``.

    Any existing ``rank`` column is replaced. Sampled rows with the same key and text all take
    their column values from a single representative row.
    """
    row_struct = F.struct(*passthrough_columns(docs.columns, ["rank"]))
    rows = docs.select(column(key), F.xxhash64(column(text)), column(text), row_struct)
    rows = rows.toDF("id", "digest", "text", "row")
    join_keys = ["id", "digest"]
    weighted = compute_importance_weights(
        rows, fit(docs, target, text=text), keep=join_keys
    )
    sampled = sample_by_weight(weighted, percent, seed, min_words, "id").filter(
        "rank IS NOT NULL"
    )
    sampled_keys = broadcast_if_small(
        sampled.select(*join_keys).distinct(), sampled.count()
    )
    matched = lookup(
        rows.drop("text"), sampled_keys, join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return lookup(sampled, matched, join_keys, "inner", salt_by="rank").select(
        "row.*", "rank"
    )


def _count_ngram_buckets(
    df: DataFrame, text: str, max_ngram: int, n_buckets: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        hasher = NgramHasher(max_ngram, n_buckets)
        counts = np.zeros(n_buckets + 1, np.int64)
        for batch in slice_batches(batches):
            for buckets in hasher.buckets(PlainWords(batch["text"])):
                counts += np.bincount(buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts[:-1])
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial = df.select(text_or_empty(text).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = partial.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(n_buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts
