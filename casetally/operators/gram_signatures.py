"""A lossless prefix filter for similarity joins: candidates must share several rare n-grams.

A pair that meets a threshold shares a known minimum number of n-grams. Sorted rarest first, the
first few of those fall in the *prefix* of both strings. A *signature* is a fixed-size subset of a
prefix and serves as the join key. Each additional n-gram makes a chance match about ten times less
likely. Very frequent n-grams, such as those from shared leading text, sort last and are ignored.

The prefix of a long string has too many subsets, so its n-grams are hashed into classes and only
combined within a class: among ``classes * (taken - 1) + 1`` shared n-grams, some class contains at
least ``taken``. The number of signatures therefore grows linearly with string length.
See Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.similarity import SCORE_TOLERANCE
from casetally.operators.joins import lookup, size_aware_lookup, stack
from casetally.workspace import checkpoint

_SIDES = ("text", "entry")
_STRING_COLUMNS = ("side", "id", "size", "alphabet")
_UNMATCHED_PER_CLASS = 3


@dataclass(frozen=True)
class _ThresholdBounds:
    """Bounds implied by the threshold, as SQL over ``total``, the combined length of a pair."""

    threshold: float
    width: int
    together: int

    @property
    def matched(self) -> str:
        """Minimum number of matching characters on each side."""
        return f"ceil({self.threshold / 2 - SCORE_TOLERANCE}D * total)"

    @property
    def common(self) -> str:
        """Minimum number of shared n-grams. An unmatched character breaks at most one bigram."""
        return f"(3 * {self.matched} - total + 1)" if self.width == 2 else self.matched

    @property
    def classes(self) -> str:
        """Hash class count. Grows with the prefix in powers of two, so most candidates share it."""
        classes_per_char = (1 - self.threshold) / max(
            self.together, _UNMATCHED_PER_CLASS
        )
        return f"shiftleft(1, length(bin(floor({classes_per_char}D * total))) - 1)"

    @property
    def taken(self) -> str:
        """N-grams per signature: ``together``, or fewer if the guaranteed overlap is too small."""
        return (
            f"int(least({self.together}, ({self.common} - 1) DIV {self.classes} + 1))"
        )

    @property
    def least_rest(self) -> str:
        """Minimum number of n-grams remaining at a signature's last n-gram, inclusive."""
        return f"({self.common} - {self.classes} * ({self.taken} - 1))"


@dataclass(frozen=True)
class GramIndex:
    """An index of the n-grams shared by texts and entries, with IDs in ``_text`` and ``_entry``.

    ``rest`` is an n-gram's rank within its string, starting at 1 for the most frequent.
    """

    texts: DataFrame
    entries: DataFrame
    keys: Sequence[str]
    width: int
    grams: DataFrame

    @staticmethod
    def build(
        texts: DataFrame, entries: DataFrame, keys: Sequence[str], threshold: float
    ) -> "GramIndex":
        """Index the ``text`` and ``entry`` columns for this threshold and all higher ones."""
        # Below 2/3, a matching pair is not guaranteed to share a bigram.
        width = 2 if 3 * threshold >= 2 else 1
        sides = [
            checkpoint(df.withColumn(f"_{side}", F.monotonically_increasing_id()))
            for side, df in zip(_SIDES, (texts, entries))
        ]
        grams = checkpoint(
            stack(*(_hash_ngrams(*args, keys, width) for args in zip(sides, _SIDES)))
        )
        pair_count_sql = (
            "double(count_if(side = 'text')) * count_if(side = 'entry') AS meetings"
        )
        shared_grams = (
            grams.groupBy("gram").agg(F.expr(pair_count_sql)).filter("meetings > 0")
        )
        frequency_window = Window.partitionBy("side", "id").orderBy(
            F.desc("meetings"), "gram"
        )
        ranked = lookup(grams, shared_grams, ["gram"], "inner", salt_by="id")
        ranked = ranked.withColumn("rest", F.row_number().over(frequency_window)).drop(
            "meetings"
        )
        return GramIndex(*sides, keys, width, checkpoint(ranked))

    def without(self, matched_texts: DataFrame) -> "GramIndex":
        """Return an index that excludes texts whose ``_text`` ID is in ``matched_texts``."""
        ids = matched_texts.selectExpr("'text' AS side", "_text AS id")
        return replace(self, grams=self.grams.join(ids, ["side", "id"], "left_anti"))

    def meetings(self, threshold: float, signature_size: int) -> DataFrame:
        """Return the unfiltered join: one row per signature shared by a text and an entry."""
        bounds = _ThresholdBounds(threshold, self.width, signature_size)
        prefixes = checkpoint(self._fronts(bounds))
        text_sigs, entry_sigs = (
            _prefix_signatures(prefixes, side, signature_size) for side in _SIDES
        )
        return lookup(text_sigs, entry_sigs, ["signature"], "inner", salt_by="_text")

    def candidates(self, threshold: float, signature_size: int) -> DataFrame:
        """Return a deduplicated superset of the pairs that meet the threshold, with all columns.

        Length, position and character-set filters run inside the join to keep the shuffle small.
        """
        bounds = _ThresholdBounds(threshold, self.width, signature_size)
        joined = self.meetings(threshold, signature_size).selectExpr(
            "*", "text.size + entry.size AS total"
        )
        filtered = joined.filter(f"""least(text.size, entry.size) >= {bounds.matched}
            AND least(text.rest, entry.rest) >= {bounds.least_rest}
            AND bit_count(text.alphabet.once ^ entry.alphabet.once)
              + bit_count(text.alphabet.twice ^ entry.alphabet.twice)
              <= total - 2 * {bounds.matched}""")
        pairs = filtered.select("_text", "_entry").distinct().join(self.texts, "_text")
        return lookup(pairs, self.entries, ["_entry", *self.keys], "inner").drop(
            "_entry"
        )

    def _fronts(self, bounds: _ThresholdBounds) -> DataFrame:
        """Group each string's prefix by class, for every ``(classes, taken)`` a match may need."""
        max_total = f"bigint(size * {2 / bounds.threshold + SCORE_TOLERANCE}D)"
        scheme_cols = (
            F.expr(f"{bounds.classes} AS classes"),
            F.expr(f"{bounds.taken} AS taken"),
        )
        schemes = checkpoint(
            self.grams.select("size")
            .distinct()
            .selectExpr("size", f"explode(sequence(size + 1, {max_total})) AS total")
            .filter(f"least(size, total - size) >= {bounds.matched}")
            .groupBy("size", *scheme_cols)
            .agg(F.expr(f"min({bounds.least_rest}) AS least_rest"))
        )
        joined = size_aware_lookup(
            self.grams, schemes, schemes.count(), ["size"], salt_by="id"
        )
        return (
            joined.filter("rest >= least_rest")
            .groupBy(*_STRING_COLUMNS, "classes", "taken", F.pmod("gram", "classes"))
            .agg(
                F.sort_array(F.collect_list(F.struct("rest", "gram")), asc=False).alias(
                    "front"
                )
            )
            .filter("size(front) >= taken")
        )


def _prefix_signatures(
    prefixes: DataFrame, side: str, signature_size: int
) -> DataFrame:
    """Hash every combination of ``taken`` n-grams in a prefix, selected left to right."""
    df = prefixes.filter(F.col("side") == side)
    df = df.withColumns({"at": F.lit(-1), "signature": F.xxhash64("classes", "taken")})
    for i in range(signature_size):
        positions = f"sequence(at + 1, size(front) - taken + {i})"
        df = df.withColumn(
            "at", F.expr(f"explode(IF(taken > {i}, {positions}, array(at)))")
        )
        df = df.withColumn("signature", F.expr("xxhash64(signature, front[at].gram)"))
    metadata = f"(size, front[at].rest AS rest, alphabet) AS {side}"
    return df.selectExpr("signature", f"id AS _{side}", metadata)


def _hash_ngrams(
    df: DataFrame, side: str, keys: Sequence[str], width: int
) -> DataFrame:
    """Hash each string's n-grams, including those at its boundaries, together with its keys.

    Repeated n-grams are numbered so that each occurrence gets its own hash.
    """
    pad = "' '" if width == 2 else "''"
    letters = df.filter(F.col(side) != "").select(
        F.xxhash64(F.lit(0), *keys).alias("keys"),
        F.lit(side).alias("side"),
        F.col(f"_{side}").alias("id"),
        F.length(side).cast("long").alias("size"),
        F.expr(f"split({pad} || {side} || {pad}, '') AS letters"),
    )
    grams_sql = f"transform(sequence(1, size(letters) - {width - 1}), i -> slice(letters, i, {width}))"
    letters = letters.withColumn("alphabet", _letter_bitmasks("letters"))
    grams = letters.withColumn("gram", F.expr(f"explode({grams_sql})"))
    counts = grams.groupBy(
        *_STRING_COLUMNS, F.xxhash64("keys", "gram").alias("gram")
    ).count()
    occurrences = counts.withColumn("occurrence", F.expr("explode(sequence(1, count))"))
    return occurrences.select(
        *_STRING_COLUMNS, F.xxhash64("gram", "occurrence").alias("gram")
    )


def _letter_bitmasks(letters_col: str) -> Column:
    """Build bitmasks of the letters, modulo 64, that occur at least ``once`` and ``twice``."""
    bit = "shiftleft(1L, ascii(letter) % 64)"
    merge_sql = (
        f"struct(seen.once | {bit} AS once, seen.twice | (seen.once & {bit}) AS twice)"
    )
    initial_sql = "struct(0L AS once, 0L AS twice)"
    return F.expr(
        f"aggregate({letters_col}, {initial_sql}, (seen, letter) -> {merge_sql})"
    )
