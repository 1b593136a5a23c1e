"""Classify free text into standard hashtags using an ordered list of rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.similarity import closest_entry, could_match
from casetally.functions.text import SPACE_CLASS, WORD_CLASS, ColumnOrName, trimmed
from casetally.operators.columns import computed_once

BLANK_LABEL = "Blanks"
OTHER_LABEL = "Other comments"

_DOUBLE_SPACE = f"{SPACE_CLASS}{{2}}"
_HASHTAG_SEGMENT = rf"(?s)(?:^|{_DOUBLE_SPACE})(#.*?)(?={_DOUBLE_SPACE}|\z)"
_LEADING_PHRASE = rf"^#{WORD_CLASS}++(?:{SPACE_CLASS}{WORD_CLASS}++)*+"


def classify(
    df: DataFrame,
    text: ColumnOrName,
    tags: Sequence[str],
    threshold: float,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with ``label``, ``rule_name`` and any similarity ``score``.

    Matching ignores case and surrounding whitespace, and collapses consecutive ``#`` characters.
    The first matching rule applies:

    ``blank``   the text is null or empty.
    ``bare``    the text has no ``#`` and fuzzy-matches a tag once one is prepended.
    ``prefix``  the text starts with a tag; the longest match is used.
    ``token``   after splitting on double spaces, all segments starting with ``#`` are the same tag.
    ``phrase``  the text starts with ``#`` and a phrase that fuzzy-matches a tag.
    ``other``   anything else.

    There is no shuffle, so heavily skewed comments are not a problem and streaming DataFrames work
    the same as batch ones. Only fuzzy-match candidates are sent to Python for scoring.
    """
    keys = [tag.lower() for tag in tags]
    tag_by_key = spellings(tags)

    cleaned = F.regexp_replace(F.coalesce(trimmed(text), F.lit("")), "##+", "#")
    rows = computed_once(df.withColumn("_text", cleaned), "_text")
    lower_text, has_hash = F.lower("_text"), F.contains("_text", F.lit("#"))

    rows = computed_once(
        rows.withColumn("_prefix", _match_tag_prefix(lower_text, tags)), "_prefix"
    )
    unmatched = has_hash & F.isnull("_prefix")
    segments = F.array_distinct(
        F.regexp_extract_all(lower_text, F.lit(_HASHTAG_SEGMENT))
    )
    rows = rows.withColumns(
        {
            "_token": F.when(
                unmatched, F.try_element_at(tag_by_key, F.array_join(segments, "  "))
            ),
            "_probe": F.when(~has_hash, F.concat(F.lit("#"), lower_text)).when(
                unmatched, F.lower(F.regexp_extract("_text", _LEADING_PHRASE, 0))
            ),
        }
    )
    rows = computed_once(rows, "_token", "_probe")

    probe = F.col("_probe")
    exact_match = F.try_element_at(tag_by_key, probe)
    fuzzy_candidate = F.when(
        F.isnull(exact_match) & could_match(probe, keys, threshold), probe
    )
    rows = rows.withColumns({"_exact": exact_match, "_probe": fuzzy_candidate})
    rows = computed_once(rows, "_probe").withColumn(
        "_match", closest_entry(probe, keys, threshold)
    )

    is_blank = F.col("_text") == ""
    best_match = F.coalesce("_exact", F.try_element_at(tag_by_key, "_match.entry"))
    label = F.coalesce(
        F.when(is_blank, BLANK_LABEL),
        "_prefix",
        "_token",
        best_match,
        F.lit(OTHER_LABEL),
    )
    rule_name = (
        F.when(is_blank, "blank")
        .when(F.isnotnull("_prefix"), "prefix")
        .when(F.isnotnull("_token"), "token")
        .when(F.isnull(best_match), "other")
        .when(has_hash, "phrase")
        .otherwise("bare")
    )
    score = F.when(F.isnull("_token"), F.nvl2("_exact", F.lit(1.0), "_match.score"))
    result = F.struct(
        label.alias("label"), rule_name.alias("rule_name"), score.alias("score")
    )
    temp_cols = ("_text", "_prefix", "_token", "_exact", "_probe", "_match")
    return rows.withColumn(output_col, result).drop(*temp_cols)


def spellings(tags: Sequence[str]) -> Column:
    """Build a map column from each lowercase tag to its canonical spelling."""
    return F.create_map(*(F.lit(text) for tag in tags for text in (tag.lower(), tag)))


def _match_tag_prefix(lower_text: Column, tags: Sequence[str]) -> Column:
    longest_first = sorted(tags, key=len, reverse=True)
    return F.coalesce(
        *(
            F.when(F.startswith(lower_text, F.lit(tag.lower())), tag)
            for tag in longest_first
        )
    )
