"""Prefilter candidate texts for a regular expression using the trigrams that it requires.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of
UTF-8 with A-Z lowercased, so one index serves patterns with and without ASCII case folding.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from re import _parser as regex_syntax
from typing import NamedTuple

import numpy as np

_MAX_EXACT_STRINGS = 16


class Query(NamedTuple):
    """A boolean AND or OR over ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> Iterator[bytes]:
        """Yield every trigram referenced by the query."""
        for term in self.terms:
            yield from term.trigrams() if isinstance(term, Query) else [term]


FULL_SCAN = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every matching text satisfies, falling back to :data:`FULL_SCAN`."""
    if not pattern.flags & re.ASCII:
        return FULL_SCAN  # Unicode case folding equates letters that the index treats as distinct.
    return _as_query(
        _analyze_sequence(regex_syntax.parse(pattern.pattern, pattern.flags))
    )


class TrigramIndexer:
    """Builds posting lists for the trigrams used by the given queries, one batch at a time."""

    def __init__(self, queries: Iterable[Query]):
        self._trigrams = sorted(
            {trigram for query in queries for trigram in query.trigrams()}
        )
        self._codes = np.array(
            [int.from_bytes(t, "big") for t in self._trigrams], np.int64
        )
        self._is_asked = np.zeros(2**24, bool)
        self._is_asked[self._codes] = True

    def postings(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> dict[bytes, np.ndarray]:
        """Map each trigram to the sorted indices of the texts that contain it."""
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.int32)
        codes = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
        starts = np.flatnonzero(self._is_asked[codes])
        rows = np.searchsorted(offsets, starts, "right") - 1
        entries = np.unique(
            (codes[starts].astype(np.int64) << 32 | rows)[
                starts + 3 <= offsets[rows + 1]
            ]
        )
        posting_lists = np.split(
            entries & 0xFFFFFFFF, np.searchsorted(entries, self._codes[1:] << 32)
        )
        return dict(zip(self._trigrams, posting_lists))


def candidates(
    query: Query | bytes, postings: dict[bytes, np.ndarray], n_texts: int
) -> np.ndarray:
    """Return the indices of texts satisfying ``query``, intersecting shortest posting lists first."""
    if isinstance(query, bytes):
        return postings[query]
    posting_lists = sorted(
        (candidates(term, postings, n_texts) for term in query.terms), key=len
    )
    if not posting_lists:
        return np.arange(n_texts)
    return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)


# Analysis result for a subpattern: the set of strings it can match, or else a trigram query.
MatchInfo = set[bytes] | Query


def _analyze_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    conditions, exact_strings = [], {b""}
    for opcode, argument in nodes:
        info = _analyze_node(str(opcode), argument)
        if isinstance(info, Query):
            conditions += [_as_query(exact_strings), info]
            exact_strings = {b""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            conditions.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {left + right for left in exact_strings for right in info}
    return (
        _all_of([*conditions, _as_query(exact_strings)])
        if conditions
        else exact_strings
    )


def _analyze_node(opcode: str, argument) -> MatchInfo:
    match opcode, argument:
        case "LITERAL", code:
            return {chr(code).encode("utf-8", "surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_EXACT_STRINGS:
            return _merge_alternatives(
                [_analyze_node("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _merge_alternatives(
                [_analyze_node(str(kind), value) for kind, value in members]
            )
        case "BRANCH", (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, body) if not flags & re.UNICODE:
            return _analyze_sequence(body)
        case "ATOMIC_GROUP", body:
            return _analyze_sequence(body)
        case (
            ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"),
            (min_count, max_count, body),
        ):
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([{b""}, _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_count, 3))
            return required if min_count == max_count <= 3 else _as_query(required)
        case (("AT" | "ASSERT" | "ASSERT_NOT"), _):
            return {b""}
    return FULL_SCAN


def _merge_alternatives(alternatives: list[MatchInfo]) -> MatchInfo:
    if not any(isinstance(info, Query) for info in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, alternatives))


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(terms: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(terms) - {FULL_SCAN})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return FULL_SCAN if FULL_SCAN in terms else Query(False, terms)
