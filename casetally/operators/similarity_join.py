"""String similarity joins that find every match but score only pairs that pass lossless filters.

When a string is exploded, the resulting rows carry its digest rather than the full string.
"""

from bisect import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.similarity import SCORE_TOLERANCE, similarity_score
from casetally.operators.gram_signatures import GramIndex
from casetally.operators.joins import (
    sum_by_key,
    distinct_semi_join,
    first_per_key,
    lookup,
    stack,
)
from casetally.workspace import checkpoint

# Block sizes (strings per key, on both sides) where a third and fourth signature n-gram pay off.
_BLOCK_SIZE_THRESHOLDS = (10_000, 1_000_000)


def single_edit_edges(words: DataFrame, word_col: str) -> DataFrame:
    """Return edges ``(a, b)`` connecting all words one insertion, deletion or substitution apart.

    Each word is indexed by every pattern formed by substituting or inserting one wildcard. Words
    sharing a pattern are all neighbours, so linking each to a single representative is enough.
    A pattern is two running hashes, of the text before and after the wildcard, so a word of n
    characters yields 2n + 1 fixed-width rows. ``words`` must be distinct and is read three times.
    """
    word_ids = words.selectExpr(f"unhex(md5({word_col})) AS id", f"{word_col} AS word")
    explode_sql = "posexplode(array_append(split(word, ''), '')) AS (at, letter)"
    letters = word_ids.selectExpr("id", "length(word) AS size", explode_sql).selectExpr(
        "id",
        "at",
        "size",
        "xxhash64(letter, at) AS ahead",
        "xxhash64(letter, size - at) AS back",
    )
    window = Window.partitionBy("id")
    prefix_hash = (
        F.bit_xor("ahead").over(window.orderBy("at")).bitwiseXOR(F.col("ahead"))
    )
    suffix_hash = F.bit_xor("back").over(window.orderBy(F.desc("at")))
    patterns = checkpoint(
        letters.withColumns({"before": prefix_hash, "rest": suffix_hash}).selectExpr(
            "id",
            "before",
            "explode(IF(at < size, array(rest, rest ^ back), array(rest))) AS after",
        )
    )
    pattern_keys = ["before", "after"]
    hubs = patterns.groupBy(*pattern_keys).agg(
        F.min("id").alias("hub"), F.count("*").alias("n")
    )
    edges = lookup(patterns, hubs.filter("n > 1"), pattern_keys, "inner").filter(
        "id <> hub"
    )
    edges = edges.select("id", "hub").distinct().join(word_ids.toDF("id", "a"), "id")
    return edges.join(word_ids.toDF("hub", "b"), "hub").select("a", "b")


def best_matches(
    texts: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    threshold: float,
    preference: str = "entry",
    few: int = 32,
    signature_size: int | None = None,
) -> DataFrame:
    """Return the most similar ``entry`` with the same keys, and its ``score``, per distinct text.

    Texts whose best score is below the threshold are dropped. Ties go to the entry with the
    lowest value in the ``preference`` column.

    A block (rows sharing ``keys``) with at most ``few`` texts or entries is joined directly, which
    caps the fan-out at ``few``. In larger blocks, candidates must share ``signature_size`` rare
    n-grams, which by default grows with block size. Neither setting changes the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = checkpoint(texts)
    entries = checkpoint(distinct_semi_join(entries, texts.select(*keys)))
    block_sizes = sum_by_key(
        keys,
        texts.selectExpr(*keys, "1 AS texts"),
        entries.selectExpr(*keys, "1 AS entries"),
    )
    large_blocks = checkpoint(block_sizes.filter(f"greatest(texts, entries) > {few}"))
    blocks_to_index = large_blocks.filter(f"least(texts, entries) > {few}")
    entry_heavy_keys = large_blocks.filter(f"entries > {few}").select(*keys)

    def select_best(pairs: DataFrame, min_score: float) -> DataFrame:
        # Each unmatched character is one edit, so most pairs can be pruned in the JVM.
        max_edits = (
            f"int((length(text) + length(entry)) * {1 - min_score + SCORE_TOLERANCE}D)"
        )
        candidates = pairs.filter(f"levenshtein(text, entry, {max_edits}) >= 0")
        scored = candidates.withColumn("score", similarity_score("text", "entry"))
        order_by = F.struct(-F.col("score"), preference)
        return first_per_key(
            scored.filter(F.col("score") >= min_score), [*keys, "text"], order_by
        )

    # Salt whichever side of the block is large.
    direct_texts = lookup(
        texts, large_blocks.filter(f"texts <= {few}").select(*keys), keys, "left_semi"
    )
    pairs = stack(
        lookup(
            texts,
            lookup(entries, entry_heavy_keys, keys, "left_anti"),
            keys,
            "inner",
            "text",
        ),
        lookup(entries, direct_texts, keys, "inner", "entry"),
    )
    if not (
        max_block_size := blocks_to_index.selectExpr(
            "max(least(texts, entries))"
        ).first()[0]
    ):
        return select_best(pairs, threshold)

    sides = (
        lookup(df, blocks_to_index.select(*keys), keys, "left_semi")
        for df in (texts, entries)
    )
    index = GramIndex.build(*sides, keys, threshold)
    signature_size = signature_size or 2 + bisect(
        _BLOCK_SIZE_THRESHOLDS, max_block_size
    )
    # Sequential logins are nearly all similar, so resolve close matches first and skip those texts.
    matches = []
    for cutoff in ((3 + threshold) / 4, (1 + threshold) / 2):
        matches.append(
            checkpoint(select_best(index.candidates(cutoff, signature_size), cutoff))
        )
        index = index.without(matches[-1])
    pairs = stack(pairs, index.candidates(threshold, signature_size))
    return stack(select_best(pairs, threshold), *matches).drop("_text")
