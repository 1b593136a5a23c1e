"""Suffix array over one shard of documents, with vectorized search for many query suffixes.

See Manber and Myers, "Suffix Arrays" (1993). Construction and search both use prefix doubling, so
the number of array operations is logarithmic rather than linear in the length of a repeat.
"""

from typing import NamedTuple

import numpy as np

from casetally.llm.batches import lengths_to_offsets, run_starts

UNKNOWN = -1


class Matches(NamedTuple):
    """The ``length`` query words at each ``start`` prefix the suffixes ranked in ``[low, high)``."""

    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> "Matches":
        return Matches(*(values[rows] for values in self))


class SuffixArray:
    """The sorted suffixes of a batch of texts, given as 0-based word ids and per-text offsets.

    ``word_at`` maps each suffix rank to its start position in ``word_ids``. Every text ends in a
    unique sentinel, so matches never cross text boundaries.
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray):
        n_texts = len(offsets) - 1
        with_sentinels = np.insert(word_ids + n_texts, offsets[1:], np.arange(n_texts))
        self._order, self._rank = _sort_suffixes(with_sentinels)
        self._first_rank = lengths_to_offsets(np.bincount(with_sentinels))[n_texts:]
        self.word_at = (np.cumsum(with_sentinels >= n_texts) - 1)[self._order]

    def longest_matches(self, word_ids: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Return the longest matching prefix of each query suffix, with all its occurrences.

        ``max_lengths`` caps the match length, in words, at each start position. Suffixes that begin
        with an :data:`UNKNOWN` word are skipped.
        """
        known_starts = np.flatnonzero(word_ids != UNKNOWN)
        rank_bounds = (
            self._first_rank[word_ids[known_starts] + offset] for offset in (0, 1)
        )
        levels = [Matches(known_starts, np.ones_like(known_starts), *rank_bounds)]
        while len(
            (doubled := self._extended(levels[-1], levels[-1], max_lengths)).start
        ):
            levels.append(doubled)

        matches = levels[0].take(np.arange(len(known_starts)))
        for level in reversed(levels):
            extended = self._extended(matches, level, max_lengths)
            rows = np.searchsorted(known_starts, extended.start)
            matches.length[rows], matches.low[rows], matches.high[rows] = extended[1:]
        return matches

    def first_occurrences(self, matches: Matches) -> np.ndarray:
        """Return the word position of each match's first occurrence."""
        # Sort descending so the reduceat slices between matches are empty and cost nothing.
        order = np.argsort(-matches.low)
        bounds = np.column_stack([matches.low, matches.high])[order].ravel()
        min_positions = np.minimum.reduceat(np.append(self.word_at, 0), bounds)[::2]
        return min_positions[np.argsort(order)]

    def _extended(
        self, matches: Matches, level: Matches, max_lengths: np.ndarray
    ) -> Matches:
        """Extend each match by the adjacent match in ``level``, keeping those that still occur."""
        end = matches.start + matches.length
        extensions = level.take(
            np.searchsorted(level.start, end).clip(max=len(level.start) - 1)
        )
        can_extend = (extensions.start == end) & (
            matches.length + extensions.length <= max_lengths[matches.start]
        )
        matches = matches.take(can_extend)
        extensions = extensions.take(can_extend)
        low = self._bisect(matches, extensions.low)
        high = self._bisect(matches, extensions.high)
        return Matches(
            matches.start, matches.length + extensions.length, low, high
        ).take(low < high)

    def _bisect(self, matches: Matches, target_ranks: np.ndarray) -> np.ndarray:
        """Binary-search each match for the first suffix whose remainder has at least the target rank."""
        low = matches.low.copy()
        high = matches.high.copy()
        rows = np.arange(len(low))
        while len(rows):
            mid = (low[rows] + high[rows]) // 2
            below_target = (
                self._rank[self._order[mid] + matches.length[rows]] < target_ranks[rows]
            )
            low[rows[below_target]] = mid[below_target] + 1
            high[rows[~below_target]] = mid[~below_target]
            rows = rows[low[rows] < high[rows]]
        return low


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's rank. Each pass re-sorts only tied suffixes."""
    symbol_bits = int(text.max(initial=1)).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + len(text)]

    order, rank, tied = (np.arange(len(text)) for _ in range(3))
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        starts = run_starts(keys[key_order])
        sizes = np.diff(starts, append=len(tied))
        rank[suffixes] = tied[starts].repeat(sizes)
        tied = tied[(sizes > 1).repeat(sizes)]
        keys = rank[order[tied]] * len(text) + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order, rank
