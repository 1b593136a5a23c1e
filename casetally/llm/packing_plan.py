"""Plan sequence packing from a histogram of chunk lengths.

Each step allocates as many identical sequences as the counts allow, so runtime and plan size
depend on the sequence capacity rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A packing pattern of ordered ``(length, copies)`` runs and how many sequences use it."""

    runs: tuple[tuple[int, int], ...]  # (length, copies)
    sequences: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot per chunk, using exact fits first and then best fit.

    In a small corpus, exact pairs and triples can use up the short chunks needed to pack the
    residual. Try limits of three, two and one chunk per exact fit, and keep the plan with the
    fewest sequences.
    """
    plans = (_build_plan(histogram, capacity, max_chunks) for max_chunks in (3, 2, 1))
    return min(plans, key=lambda plan: sum(layout.sequences for layout in plan))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, max_chunks: int
) -> list[Layout]:
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    index = _ComplementIndex(counts, max_chunks)
    layouts, residual = [], {}
    for longest in sorted(histogram, reverse=True):
        while counts[longest]:
            counts[longest] -= 1
            complement = index.find(capacity - longest)
            counts[longest] += 1
            if complement is None:
                residual[longest], counts[longest] = int(counts[longest]), 0
                break
            lengths, copies = np.unique([longest, *complement], return_counts=True)
            n_sequences = int((counts[lengths] // copies).min())
            counts[lengths] -= copies * n_sequences
            layouts.append(
                Layout(tuple(zip(lengths.tolist(), copies.tolist()))[::-1], n_sequences)
            )
    return layouts + _best_fit(residual, capacity)


class _ComplementIndex:
    """Lookup tables from a target sum to the pairs and triples of lengths that add up to it.

    A pair is stored as its shorter length, and a triple as the length that completes a pair.
    Entries are built lazily, and exhausted combinations are pruned on lookup.
    """

    def __init__(self, counts: np.ndarray, max_chunks: int):
        self._stock = counts
        self._searches = (self._single, self._pair, self._triple)[:max_chunks]
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, np.ndarray] = {}

    def find(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths that sum to ``gap``, preferring higher counts."""
        return (
            next(filter(None, (search(gap) for search in self._searches)), None)
            if gap
            else []
        )

    def _single(self, total: int) -> list[int] | None:
        return [total] if self._stock[total] else None

    def _pair(self, total: int, *fixed_lengths: int) -> list[int] | None:
        counts = self._stock
        shorter = (
            self._pairs[total] if total in self._pairs else np.arange(1, total // 2 + 1)
        )
        shorter = self._pairs[total] = shorter[
            (counts[shorter] > 0) & (counts[total - shorter] > 0)
        ]
        members = np.array(
            np.broadcast_arrays(shorter, total - shorter, *fixed_lengths)
        )
        available = (
            counts[members] // sum(members == member for member in members)
        ).min(axis=0)
        return members[:, available.argmax()].tolist() if available.any() else None

    def _triple(self, total: int) -> list[int] | None:
        counts = self._stock
        if total not in self._triples:
            # Convolve the availability mask with itself to count the pairs for every sum at once.
            n_pairs = np.fft.irfft(
                np.fft.rfft(counts[:total] > 0, 2 << total.bit_length()) ** 2
            )
            self._triples[total] = total - np.flatnonzero(n_pairs[:total] > 0.5)
        candidates = self._triples[total] = self._triples[total][
            counts[self._triples[total]] > 0
        ]
        by_count_desc = candidates[
            np.argsort(-counts[candidates], kind="stable")
        ].tolist()
        return next(
            filter(
                None, (self._pair(total - length, length) for length in by_count_desc)
            ),
            None,
        )


def _best_fit(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Run best-fit decreasing on groups of identical sequences instead of individual ones."""
    groups: list[tuple[int, Layout]] = []  # sorted by remaining capacity
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(groups, length, key=itemgetter(0))
            new_group = capacity, Layout((), remaining)
            gap, (runs, n_sequences) = (
                groups.pop(best_idx) if best_idx < len(groups) else new_group
            )
            copies = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // copies)
            insort(
                groups,
                (gap - copies * length, Layout((*runs, (length, copies)), n_filled)),
            )
            if runs and n_filled < n_sequences:
                insort(groups, (gap, Layout(runs, n_sequences - n_filled)))
            remaining -= n_filled * copies
    return [layout for _, layout in groups]
