"""Locate and redact matches within each row using Spark's built-in array functions.

A span is a struct of ``kind``, ``start`` and ``end``, with offsets in code points and an exclusive
end. Processing a text of n characters with m spans takes O(n + m log m) time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.operators.columns import let

_CONTEXT_CHARS = 32
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost matches with ``start``, ``end``, ``value`` and ``before``/``after`` context.

    Spark does not return match offsets, so they are prefix sums of the match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda left, right: left + right), build_match
        )

    def split_and_locate(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: locate_matches(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_locate)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(value, F.nvl(F.get(acc, i - stride), F.lit(0))),
        )

    def scan(values: Column) -> Column:
        max_exponent = F.floor(F.log2(F.size(values) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def drop_nested_spans(
    spans: Column, always: Callable[[Column], Column] | None = None
) -> Column:
    """Sort spans by position and drop those contained in another, unless they match ``always``.

    Among spans with identical bounds, one that matches ``always`` takes precedence.
    """
    always = always or (lambda _: F.lit(False))

    def with_sort_key(span: Column) -> Column:
        return F.struct(span.start, -span.end, ~always(span), span.alias("span"))

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return always(span) | (span.end > F.nvl(F.get(max_ends, i - 1), F.lit(0)))

        return F.filter(sorted_spans, should_keep)

    return let(
        F.sort_array(F.transform(spans, with_sort_key)).span,
        lambda ordered: let(
            prefix_scan(ordered.end, F.greatest),
            lambda max_ends: filter_spans(ordered, max_ends),
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Spans may overlap, and nulls are preserved."""

    def build_redacted(utf32: Column, outer_spans: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas a string must be scanned from the start.
        def slice_text(start: Column, end: Column) -> Column:
            chunk = utf32.substr(4 * start + 1, 4 * F.greatest(end - start, F.lit(0)))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            prefix = slice_text(
                F.nvl(F.get(outer_spans, i - 1).end, F.lit(0)), span.start
            )
            return F.concat(prefix, F.lit("["), F.upper(span.kind), F.lit("]"))

        tail = slice_text(F.element_at(outer_spans, -1).end, F.length(text))
        return F.concat(F.array_join(F.transform(outer_spans, mask_span), ""), tail)

    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(drop_nested_spans(spans), lambda s: build_redacted(utf32, s)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
