"""Vectorized feature hashing of word n-grams.

An n-gram's bucket is the CRC-32 of its space-joined words, modulo the number of buckets. N-gram
strings are never materialized. CRC-32 is linear, so appending a word transforms the running
checksum by a map that depends only on the word's length, then XORs in the word's own checksum.
"""

import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow.compute as pc

from casetally.llm.plain_words import PlainWords

_SPACE_CRC = zlib.crc32(b" ")
_TABLE_SIZE = 4 * 256


class NgramHasher:
    """Hashes n-grams of 1 to ``max_ngram`` words. Reuse a single instance per task."""

    def __init__(self, max_ngram: int, n_buckets: int):
        self._longest_run = max_ngram
        self._n_buckets = n_buckets
        self._tables: dict[int, np.ndarray] = {}

    def buckets(self, words: PlainWords) -> Iterator[np.ndarray]:
        """Yield one array per n-gram size, with the bucket of the n-gram ending at each word.

        Positions with too few preceding words in their text get the sentinel ``n_buckets``.
        """
        vocab = words.spellings.to_pylist()
        word_crcs, space_prefixed_crcs = (
            np.fromiter(map(zlib.crc32, vocab, repeat(initial_crc)), "<u4")[words.ids]
            for initial_crc in (0, _SPACE_CRC)
        )
        lengths, inverse = np.unique(
            pc.binary_length(words.spellings), return_inverse=True
        )
        tables = np.array(
            [self._table(length + 1) for length in lengths.tolist()], "<u4"
        ).ravel()
        table_offsets = (inverse * _TABLE_SIZE)[words.ids]
        positions = words.places()
        crcs = word_crcs

        for prefix_len in range(self._longest_run):
            if prefix_len:
                prefix_crc_bytes = np.roll(crcs, 1).view(np.uint8).reshape(-1, 4)
                crcs = space_prefixed_crcs.copy()
                for byte in range(4):
                    crcs ^= tables[256 * byte :].take(
                        table_offsets + prefix_crc_bytes[:, byte]
                    )
            yield np.where(
                positions >= prefix_len, crcs % self._n_buckets, self._n_buckets
            )

    def _table(self, n_bytes: int) -> np.ndarray:
        """Return the table that advances a CRC by ``n_bytes``, keyed by byte position and value."""
        if n_bytes not in self._tables:
            zeros = bytes(n_bytes)
            basis = np.array([zlib.crc32(zeros, 1 << bit) for bit in range(32)])
            basis ^= zlib.crc32(zeros)
            bits = np.arange(256)[:, None] >> np.arange(8) & 1
            self._tables[n_bytes] = np.bitwise_xor.reduce(
                basis.reshape(4, 1, 8) * bits, axis=2
            )
        return self._tables[n_bytes]
