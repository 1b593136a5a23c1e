"""Ratcliff/Obershelp similarity, for which Spark has no built-in.

The score is twice the number of matched characters divided by the combined length. Characters
are matched by finding the longest common substring and recursing to its left and right. Ties go
to the earliest position in the text, so the score is not symmetric.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.functions.text import ColumnOrName

# Guards against floating-point error when a bound should be an exact integer.
SCORE_TOLERANCE = 1e-9


def similarity(text: str, entry: str) -> float:
    """Return the similarity of a string to a vocabulary entry, from 0 to 1."""
    n_matched = 0
    stack = [(text, entry)]
    while stack:
        left, right = stack.pop()
        start = size = 0
        for i in range(len(left)):
            while i + size < len(left) and left[i : i + size + 1] in right:
                start, size = i, size + 1
        if size:
            n_matched += size
            prefix, _, suffix = right.partition(left[start : start + size])
            stack += [(left[:start], prefix), (left[start + size :], suffix)]
    return 2 * n_matched / (len(text) + len(entry)) if n_matched else 0.0


def similarity_score(text: ColumnOrName, entry: ColumnOrName) -> Column:
    """Compute :func:`similarity` for two non-null columns, once per distinct pair in a batch."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, entries: pa.Array) -> pa.Array:
        pairs = list(zip(texts.to_pylist(), entries.to_pylist()))
        scores = {pair: similarity(*pair) for pair in set(pairs)}
        return pa.array(map(scores.get, pairs), pa.float64())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    return score.asNondeterministic()(text, entry)


def closest_entry(
    text: ColumnOrName, vocabulary: Sequence[str], threshold: float
) -> Column:
    """Return the best fuzzy match from a small vocabulary, as ``struct<entry, score>``.

    Ties go to the earlier entry. Both fields are null if the text is null or no entry reaches
    the threshold. Each distinct string is scored once per batch.
    """
    entries = list(vocabulary)
    match_type = pa.struct({"entry": pa.string(), "score": pa.float64()})

    def find_best_match(value: str | None) -> tuple[str | None, float | None]:
        scores = [
            (entry, similarity(value, entry))
            for entry in entries
            if value
            and 2 * min(len(value), len(entry)) / (len(value) + len(entry)) >= threshold
        ]
        matches = [match for match in scores if match[1] >= threshold]
        return max(matches, key=lambda match: match[1], default=(None, None))

    @F.arrow_udf("struct<entry: string, score: double>")
    def match_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode(null_encoding="encode")
        matches = pa.array(
            map(find_best_match, encoded.dictionary.to_pylist()), match_type
        )
        return matches.take(encoded.indices)

    return match_batch.asNondeterministic()(text)


def could_match(text: Column, vocabulary: Sequence[str], threshold: float) -> Column:
    """Build a JVM-side Levenshtein prefilter with no false negatives and few false positives.

    Each unmatched character is one edit, and a score of ``t`` allows at most ``2 (1 - t) / t``
    unmatched characters per character of the entry.
    """
    distances = [
        F.levenshtein(
            text,
            F.lit(entry),
            int(2 * len(entry) * (1 - threshold) / threshold + SCORE_TOLERANCE),
        )
        for entry in vocabulary
    ]
    return F.array_max(F.array(*distances)) >= 0
