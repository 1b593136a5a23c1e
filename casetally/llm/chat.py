"""Format conversations as training text with a loss mask, and audit the formatted output.

Turns are shuffled once and then streamed through each task in order. Large conversations are never
fully loaded into memory: they are distributed across tasks and emitted in parts of bounded size.
"""

import hashlib
from collections.abc import Collection
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.batches import Rows, chunk_rows, map_rows
from casetally.llm.chat_template import ChatTemplate
from casetally.llm.frames import stored, text_or_empty
from casetally.operators.joins import broadcast_if_small, lookup

_CONTENT_SCHEMA = "loss_spans array<struct<start: int, end: int>>, formatted string"
_AUDIT_SCHEMA = (
    "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, "
    "formatted_chars: long>"
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = 4096,
    part_chars: int = 2**20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``section``, ``part``, ``is_whole``, ``n_turns``, ``n_escaped``,
    ``loss_spans`` and ``formatted``. The spans (``start``, ``end``, in code points) cover the
    text of turns whose role is in ``loss_roles``.

    A typical conversation produces one row with ``is_whole`` set. A conversation with more than
    ``section_turns`` rows is split into sections, each covering that many turn numbers. A part ends
    with the turn that brings it to ``part_chars``. Every part is well formed on its own, and turns
    are never split, regardless of length.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are kept.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Empty input returns an empty DataFrame.
    """

    def render_partition(rows: Rows) -> Rows:
        for (conv_id, section, is_long), group in groupby(rows, itemgetter(0, 1, 2)):
            rendered = (template.render(role, text) for *_, role, text in group)
            for part_idx, part in enumerate(chunk_rows(rendered, part_chars)):
                formatted = template.begin + "".join(turn.text for turn in part)
                is_whole = not (is_long or part_idx) and len(formatted) < part_chars
                parsed = template.parse(formatted)
                spans = [
                    (turn.start, turn.end) for turn in parsed if turn.role in loss_roles
                ]
                n_escaped = sum(turn.escaped for turn in part)
                yield conv_id, section, part_idx, is_whole, len(
                    parsed
                ), n_escaped, spans, formatted

    long_df = turns.groupBy("conv_id").count().filter(F.col("count") > section_turns)
    long_df = stored(
        long_df.selectExpr("conv_id", "true AS is_long"), "long-conversations"
    )
    df = turns.select(
        "conv_id", "turn", *(text_or_empty(c).alias(c) for c in ("role", "text"))
    )
    df = lookup(df, broadcast_if_small(long_df, long_df.count()), ["conv_id"])
    df = df.withColumn(
        "section", F.expr(f"IF(is_long, floor(turn / {section_turns}), 0)")
    )

    sort_cols = map(F.asc_nulls_last, ("conv_id", "section", "turn", "role", "text"))
    sorted_df = df.repartition("conv_id", "section").sortWithinPartitions(*sort_cols)
    sorted_df = sorted_df.select("conv_id", "section", "is_long", "role", "text")
    schema = (
        f"part int, is_whole boolean, n_turns long, n_escaped long, {_CONTENT_SCHEMA}"
    )
    return map_rows(sorted_df, render_partition, ["conv_id", "section"], schema)


def audit_conversations(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted parts and compute digests for reconciliation against the source.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (role and text of every turn, each
    followed by a newline), ``loss_chars`` and ``loss_sha256`` (the unescaped text under the loss
    mask), and ``formatted_chars``. Rows with ``is_whole`` set are hashed before the shuffle. A
    digest must be computed sequentially, so the parts of any other conversation are shuffled to a
    single task and streamed one at a time.
    """

    def hash_whole_conversations(rows: Rows) -> Rows:
        for *key, is_whole, spans, formatted in rows:
            if is_whole:
                yield *key, _compute_digests([(spans, formatted)], template), [], ""
            else:
                yield *key, None, spans, formatted

    def hash_split_conversations(rows: Rows) -> Rows:
        for (conv_id, precomputed), group in groupby(rows, itemgetter(0, 1)):
            audit = (
                precomputed.values()
                if precomputed
                else _compute_digests((row[2:] for row in group), template)
            )
            yield conv_id, tuple(audit), [], ""

    key_cols = ["conv_id", "section", "part"]
    schema = f"audit {_AUDIT_SCHEMA}, {_CONTENT_SCHEMA}"
    df = parts.select(*key_cols, "is_whole", "loss_spans", "formatted")
    df = map_rows(df, hash_whole_conversations, key_cols, schema).repartition("conv_id")
    df = df.sortWithinPartitions(*map(F.asc_nulls_last, key_cols)).drop(
        "section", "part"
    )
    return map_rows(df, hash_split_conversations, ["conv_id"], schema).select(
        "conv_id", "audit.*"
    )


def _compute_digests(parts: Rows, template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for spans, formatted in parts:
        for turn in template.parse(formatted):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in spans:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
