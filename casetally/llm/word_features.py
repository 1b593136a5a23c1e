"""Split batches of texts into words and compute hashed character features per distinct word."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from casetally.llm.batches import (
    binary_array,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    true_runs,
)

_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4


class Words(NamedTuple):
    """Dictionary-encoded words: lowercased runs of letters and their combining marks.

    ``starts``, ``ends`` and ``spelling`` have one entry per word, and ``offsets`` groups the words
    by text. ``spelling`` indexes the distinct words, whose code points are stored in ``letters``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spelling: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    def spelling_hashes(self) -> np.ndarray:
        """Return a hash of each distinct word, used as its lexicon lookup key."""
        positions = (
            np.arange(len(self.letters))
            - self.letter_offsets[parent_indices(self.letter_offsets)]
        )
        char_hashes = splitmix64((positions << 32 | self.letters).view(np.uint64))
        return np.add.reduceat(char_hashes, self.letter_offsets[:-1])

    def spelling_features(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed character n-grams, prefixes and suffixes per distinct word, with offsets."""
        bounds = np.concatenate([self.letter_offsets[:-1], self.letter_offsets[1:]])
        padded = np.insert(self.letters, bounds, ord(" ")).astype(np.uint64)
        offsets = self.letter_offsets + 2 * np.arange(len(self.letter_offsets))
        word_indices = parent_indices(offsets)
        positions = np.arange(len(padded))
        is_first = positions == offsets[word_indices]
        remaining = offsets[word_indices + 1] - positions

        features = np.empty((len(padded), _MAX_AFFIX_LENGTH + 1), np.int32)
        feature_mask = np.empty(features.shape, bool)
        hashes = np.zeros(len(padded), np.uint64)
        for n in range(1, _MAX_AFFIX_LENGTH + 2):
            hashes = splitmix64(hashes + np.roll(padded, 1 - n))
            features[:, n - 1] = (hashes >> np.uint64(32)) * np.uint64(
                n_buckets
            ) >> np.uint64(32)
            feature_mask[:, n - 1] = (remaining == n) | (remaining > n) & (
                is_first | (n <= _MAX_NGRAM_LENGTH)
            )
        indices = np.flatnonzero(feature_mask)
        return features.ravel()[indices], np.searchsorted(
            indices, offsets * features.shape[1]
        )


def split_words(texts: Sequence[str]) -> Words:
    """Split a batch of texts into words. Positions are code point offsets within each text."""
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.int32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    lowercase_table = np.zeros(code_points.max(initial=0) + 1, np.int32)
    is_letter = np.zeros(len(lowercase_table), bool)
    for code_point in distinct_code_points:
        category = unicodedata.category(chr(code_point))[0]
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if category in "LM" else 0
        )
        is_letter[code_point] = category == "L"

    lowercased = lowercase_table[code_points]
    starts, ends = true_runs(lowercased > 0, text_offsets)
    has_letter = np.logical_or.reduceat(is_letter[code_points], starts)
    starts = starts[has_letter]
    ends = ends[has_letter]
    words_and_gaps = binary_array(
        lowercased, np.append(np.c_[starts, ends], len(lowercased))
    )
    encoded = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
    letters, letter_offsets = flatten_bytes(encoded.dictionary)

    offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[parent_indices(offsets)]
    word_ids = encoded.indices.to_numpy()
    letters = letters.view(np.int32)
    return Words(
        offsets,
        starts - text_starts,
        ends - text_starts,
        word_ids,
        letters,
        letter_offsets // 4,
    )
