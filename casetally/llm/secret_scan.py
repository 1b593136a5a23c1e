"""Detect and redact credentials, using a trigram index to prefilter regex candidates.

The index is partitioned by document: each task indexes a batch of its texts, evaluates each rule's
trigram query against the posting lists, and runs the regex only on those candidates. Postings are
co-located with their texts, so there is no shuffle and frequent trigrams cannot cause skew. A rule
with no required trigrams falls back to a full scan.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from casetally.llm.batches import flatten_bytes, map_column, to_python_strings
from casetally.llm.frames import column, text_or_empty
from casetally.llm.trigram_index import TrigramIndexer, candidates, build_trigram_query
from casetally.operators.columns import quoted


class Rule(NamedTuple):
    """A secret type and its Python regex, matched with ASCII character classes and case folding."""

    kind: str
    pattern: str


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?:[A-Za-z0-9+/_.=-]{8,}|(?P<too_short>[A-Za-z0-9+/_.=-]+))",
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f][0-9a-f]{31,}"),
)

# Published formats of common keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s++[\w+/=]{16,}+)*+)",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *(?:bearer|basic) +[\w.~+/-]{16,}=*"),
    Rule("url_login", r"\b[a-z][a-z0-9+]{1,15}://[^\s:/@]++:[^\s/@]++@"),
)

# Assignments that the base rule misses or truncates: quoted values with punctuation (excluding
# placeholders), and other key names, whose values need a digit to distinguish them from identifiers.
ASSIGNMENT_RULES = (
    Rule(
        "quoted",
        r"""(?i)(?:password|passwd|secret|token|api_?key|secret_?key)["']? *[:=] *(?P<quote>["'])"""
        r"""(?![<{\[]|[$%][({]|[\w+/.=-]*+["'])[^\s"']{8,}+(?P=quote)""",
    ),
    Rule(
        "named_key",
        r"""(?i)(?:api-key|(?:secret|access|private|account)[_-]?key)["']? *[:=] *["']?"""
        r"(?=[a-z+/_.=-]{0,64}+[0-9])[\w+/.=-]{16,}",
    ),
)

RULES = BASE_RULES + FORMAT_RULES + ASSIGNMENT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and secret ``spans`` (``kind``, ``start``, ``end``) per row.

    Each rule yields its leftmost non-overlapping matches; spans from different rules may overlap.
    Matches that capture a group named ``too_short`` are skipped. Offsets are in code points, ends
    are exclusive, and spans are sorted by start, then by rule. Texts are never truncated, and null
    or empty texts have no spans. ``spans`` overwrites a ``keep`` column of the same name.
    Duplicate rows are preserved, and empty input produces empty output.
    """

    def init_worker():
        scanner = _Scanner(rules)
        return lambda texts: [scanner.scan(texts)[1]]

    output_schema = "spans array<struct<kind: string, start: int, end: int>>"
    return map_column(docs, text_or_empty(text), keep, output_schema, init_worker)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each group of overlapping secret spans with ``mask``, keeping all rows and columns.

    Texts without secrets are unchanged, and nulls are preserved.
    """

    def init_worker():
        scanner = _Scanner(rules)

        def redact_batch(texts: pa.Array) -> list:
            rows = zip(*scanner.scan(texts), texts.is_valid().to_pylist())
            return [
                [
                    _mask_spans(text, spans, mask) if valid else None
                    for text, spans, valid in rows
                ]
            ]

        return redact_batch

    output_schema = f"{quoted(text)} string"
    redacted_df = map_column(
        docs, column(text).cast("string"), docs.columns, output_schema, init_worker
    )
    return redacted_df.select(*map(column, docs.columns))


Span = tuple[str, int, int]


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._kinds = [rule.kind for rule in rules]
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._queries = [build_trigram_query(pattern) for pattern in self._patterns]
        self._indexer = TrigramIndexer(self._queries)

    def scan(self, batch: pa.Array) -> tuple[list[str], list[list[Span]]]:
        """Return the batch's texts and the secret spans found in each."""
        postings = self._indexer.postings(*flatten_bytes(batch))
        texts = to_python_strings(batch)
        spans = [[] for _ in texts]
        for kind, pattern, query in zip(self._kinds, self._patterns, self._queries):
            for row in candidates(query, postings, len(texts)):
                for match in pattern.finditer(texts[row]):
                    if match[0] and match.groupdict().get("too_short") is None:
                        spans[row].append((kind, *match.span()))
        return texts, [
            sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
        ]


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
