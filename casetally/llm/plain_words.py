"""Tokenize texts into dictionary-encoded words, dropping punctuation.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import numpy as np
import pyarrow as pa

from casetally.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    true_runs,
)

# Maps each byte to its normalized form, or to 0 if it is a word separator.
_NORMALIZATION_TABLE = bytes(
    byte * (byte > 0x7F or chr(byte).isalnum()) for byte in range(256)
).lower()


class PlainWords:
    """The words of a batch of texts, stored in one flat array. Null texts have no words.

    ``ids`` index into ``spellings``, so two IDs are equal exactly when their words are. ``offsets``
    delimits the words of each text, and ``owner`` holds the text index of each word.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._text_starts = flatten_bytes(texts)
        normalized = np.frombuffer(
            self._data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != 0
        self._starts, self._ends = true_runs(in_word, self._text_starts)
        words = binary_array(
            normalized[in_word], lengths_to_offsets(self._ends - self._starts)
        )
        encoded = words.dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.spellings = encoded.dictionary
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.owner = parent_indices(self.offsets)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - self.offsets[self.owner]

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges ``first`` to ``last`` into per-text start and end code point offsets."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                self._text_starts[self.owner[first]],
                self._starts[first],
                self._ends[last],
            )
        )
        return start - text_start, end - text_start
