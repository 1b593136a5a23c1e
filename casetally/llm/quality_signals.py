"""Text quality signals, computed per row with built-in Spark functions.

Words are delimited by spaces and U+0009 to U+000D. Lines are delimited by line feeds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.frames import passthrough_columns, text_or_empty
from casetally.operators.columns import let

WORD = r"[^\x20\x09-\x0D]+"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)


def compute_text_signals(
    docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the following counts over each row's full text:

    - ``n_words`` and ``word_chars``: words and their total length in code points
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated trigram
    - ``n_capitals``: upper-case letters

    All counts are 0 for null or empty text, and replace ``keep`` columns with the same names. Runs
    in O(n log n) time for a text of n words and requires no shuffle.
    """
    counts = let(text_or_empty(text), _count_signals)
    return docs.select(*passthrough_columns(keep, SIGNALS), F.inline(F.array(counts)))


def _count_signals(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_signals(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            _count_characters(text, r"[#*$%&|<>]"),
            let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            _count_repeated_words(words),
            _count_characters(text, r"\p{Lu}"),
        )
        return F.struct(
            *(count.cast("long").alias(name) for count, name in zip(counts, SIGNALS))
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), build_signals)


def _count_characters(text: Column, character_class: str) -> Column:
    runs = F.regexp_extract_all(text, F.lit(character_class + "+"), 0)
    return F.length(F.array_join(runs, ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as longs, with the hash in the high bits and the position in the low bits.
    Those with equal hashes are then compared as text to rule out collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_key)
    candidates = _filter_duplicate_keys(keys, lambda key: F.shiftright(key, 32))
    repeats = _filter_duplicate_keys(
        F.transform(candidates, decode_key), lambda trigram: trigram.words
    )
    covered = F.flatten(
        F.transform(repeats.start, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(F.size(words) < 4, 0).otherwise(F.size(F.array_distinct(covered)))


def _filter_duplicate_keys(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items with duplicate keys. ``key_fn`` must extract an item's leading sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            neighbours = (key_fn(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            return key_fn(item).isin(*neighbours)

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), filter_sorted)
