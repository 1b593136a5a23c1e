"""Byte-pair encoding (BPE) and decoding, with merges vectorised across words in NumPy.

Each task splits its texts into roughly word-sized *chunks* and encodes each distinct chunk once.
The symbols of all uncached words are stored in one flat array. In each round, every word merges its
lowest-ranked pair; ranks are looked up by binary search over the sorted pair keys. No shuffle is
required.

Token ids are stored in a binary column of little-endian unsigned 32-bit integers, which a training
job can memory-map directly.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from casetally.llm.batches import (
    binary_array,
    flatten_bytes,
    map_column,
    lengths_to_offsets,
)
from casetally.llm.frames import column, text_or_empty
from casetally.llm.vocabulary import NO_MERGE, Vocabulary, pair_key

ID_TYPE = np.dtype("<u4")

_NON_LATIN_START = "\u0250"
_CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 130


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize every row, including duplicates, returning ``keep``, ``ids`` and ``n_tokens``.

    Text is never truncated, and null or empty text produces no ids. Special tokens are not added,
    but any that appear literally in the text map to their ids. Output columns replace ``keep``
    columns of the same name. Empty input returns an empty DataFrame.
    """

    def init_worker():
        encoder = Encoder(vocabulary)

        def encode_batch(texts: pa.Array) -> list:
            ids, offsets = encoder.encode(texts)
            return [binary_array(ids, offsets), np.diff(offsets)]

        return encode_batch

    return map_column(
        docs, text_or_empty(text_col), keep, "ids binary, n_tokens long", init_worker
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids, returning the ``keep`` columns and the ``decoded`` text.

    Null decodes to an empty string, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    If the vocabulary defines no decoder, its raw tokens are joined with spaces.
    """

    def init_worker():
        decoder = Decoder(vocabulary)

        def decode_batch(values: pa.Array) -> list:
            data, offsets = flatten_bytes(values)
            if (offsets % ID_TYPE.itemsize).any():
                raise ValueError(f"column {ids_col} must hold whole 32-bit ids")
            return [decoder.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)]

        return decode_batch

    return map_column(encoded, column(ids_col), keep, "decoded string", init_worker)


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to inspect the text a model receives."""

    def init_worker():
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def round_trip_batch(texts: pa.Array) -> list:
            ids, offsets = encoder.encode(texts)
            return [
                binary_array(ids, offsets),
                np.diff(offsets),
                decoder.decode(ids, offsets),
            ]

        return round_trip_batch

    schema = "ids binary, n_tokens long, decoded string"
    return map_column(docs, text_or_empty(text_col), keep, schema, init_worker)


class Encoder:
    """Encodes the batches of one task, using a size-bounded cache of token ids by chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._find_words = regex.compile(vocabulary.word_pattern).findall
        self._splitter = pre_tokenizers.Split(
            Regex(vocabulary.word_pattern), "removed", True
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC()] * vocabulary.composes
            + [normalizers.Lowercase()] * vocabulary.lowercases
        )
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        if misses := [chunk for chunk in chunks if chunk not in cache]:
            ids = self._encode_chunks(misses)
            cache.update(zip(misses, ids.to_numpy(zero_copy_only=False)))
            self._known_bytes += (
                sum(map(len, misses)) + ids.nbytes + _CACHE_ENTRY_BYTES * len(misses)
            )
        return pa.array([cache[chunk] for chunk in chunks], pa.large_binary())

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        vocabulary = self._vocabulary
        texts = [chunk.decode("utf-8", "replace") for chunk in chunks]
        words, chunk_offsets, special_ids = self._words(texts)
        data, offsets = flatten_bytes(pa.array(words, pa.large_string()))
        symbols = vocabulary.byte_ids[data]
        symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        ids, offsets = merge_words(symbols, offsets, vocabulary)
        return binary_array(ids.astype(ID_TYPE), offsets[chunk_offsets])

    def _words(self, chunks: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Return all words, each chunk's offset into them, and special token ids by word index.

        A special token is replaced with a one-byte placeholder word, so no merge applies to it.
        """
        words, offsets, special_ids = [], [0], {}
        has_special = self._special.search("".join(chunks))
        for chunk in chunks:
            if has_special:
                *parts, chunk = self._special.split(chunk)
                for prefix, special_token in zip(parts[::2], parts[1::2]):
                    words += [*self._split(prefix), "?"]
                    special_ids[len(words) - 1] = self._vocabulary.special_ids[
                        special_token
                    ]
            words += self._split(chunk)
            offsets.append(len(words))
        return words, offsets, special_ids

    def _split(self, text: str) -> list[str]:
        """Normalise the text and pre-tokenize it into words.

        Latin text takes a fast path, as it is stable across Unicode versions and needs no NFC
        composition. For other text, Python's Unicode tables occasionally differ from those of the
        ``tokenizers`` library, whose ids must be matched.
        """
        if text.isascii() or max(text) < _NON_LATIN_START:
            return self._find_words(
                text.lower() if self._vocabulary.lowercases else text
            )
        normalised = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(normalised)]


class Decoder:
    """Decodes token ids into text."""

    def __init__(self, vocabulary: Vocabulary):
        separator = vocabulary.separator
        token_bytes = [token and separator + token for token in vocabulary.spellings]
        self._tokens = pa.array([*token_bytes, b""], pa.large_binary())
        self._lead = len(separator)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Return one string for each sequence of ``ids`` delimited by ``offsets``."""
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        texts = binary_array(data, token_offsets[offsets]).to_numpy(
            zero_copy_only=False
        )
        return [text[self._lead :].decode(errors="replace") for text in texts]


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to a flat array of non-empty words and return the new symbols and offsets.

    Words are split wherever two adjacent symbols can never be merged, so even very long words
    quickly reduce to short segments. Finished words are removed from the working array, and only
    pairs adjacent to a merge are looked up again.
    """
    symbols, result = symbols.copy(), np.full(len(symbols), -1, np.int32)
    source_idx = np.arange(len(symbols), dtype=np.int32)
    is_word_end = np.zeros(len(symbols), bool)
    is_word_end[offsets[1:] - 1] = True
    ranks = np.full(
        len(symbols), NO_MERGE, np.int32
    )  # Merge rank of each symbol with the next
    changed = np.ones(len(symbols), bool)

    while len(symbols):
        idx = np.flatnonzero((changed | np.roll(changed, -1)) & ~is_word_end)
        ranks[idx], is_word_end[idx] = _lookup_merge_ranks(
            symbols[idx], symbols[idx + 1], vocabulary
        )
        lengths = np.diff(np.flatnonzero(is_word_end), prepend=-1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
        )
        is_active = min_ranks != NO_MERGE
        finished_idx = np.flatnonzero(~is_active)
        result[source_idx[finished_idx]] = symbols[finished_idx]

        idx = _drop_overlapping_pairs(np.flatnonzero(is_active & (ranks == min_ranks)))
        symbols[idx] = vocabulary.merged_ids[ranks[idx]]
        ranks[idx] = NO_MERGE
        is_word_end[idx] = is_word_end[idx + 1]
        is_active[idx + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[idx] = True

        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        ranks = ranks[active_idx]
        source_idx = source_idx[active_idx]
        is_word_end = is_word_end[active_idx]
        changed = changed[active_idx]

    filled_idx = np.flatnonzero(result >= 0)
    return result[filled_idx], np.searchsorted(filled_idx, offsets)


def _lookup_merge_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's merge rank and a mask of pairs that can never end up in one token."""
    pairs = pa.array(pair_key(left, right)).dictionary_encode()
    keys = pairs.dictionary.to_numpy()
    inverse = pairs.indices.to_numpy()
    idx = np.searchsorted(vocabulary.pair_keys[:-1], keys)
    unmergeable = vocabulary.pair_keys[idx] != keys
    return (
        np.where(unmergeable, NO_MERGE, vocabulary.pair_ranks[idx])[inverse],
        unmergeable[inverse],
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, leftmost first, in each run of overlapping pairs (e.g. ``aaaa``)."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) & 1 == 0]


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII boundaries common to both word patterns.

    The latter fall before a space or newline that follows a visible character, before the last
    space preceding a visible character, and before a full stop or comma after a lowercase letter.
    """
    is_visible = (data > 32) & (data < 127)
    is_space = data == ord(" ")
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
