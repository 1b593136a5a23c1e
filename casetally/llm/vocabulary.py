"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from casetally.errors import InputError

# Word-splitting pattern used by a ByteLevel pre-tokenizer with ``use_regex``.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pattern for vocabularies that use an end-of-word suffix and drop whitespace.
SPACELESS_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

NO_MERGE = np.iinfo(np.int32).max

_SPACELESS_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": SPACELESS_WORDS},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_COMPOSE = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}


@dataclass(frozen=True)
class Vocabulary:
    """Encoding and decoding tables used by tasks. Size depends only on the file (a few megabytes)."""

    composes: bool
    lowercases: bool
    word_pattern: str
    special_ids: dict[str, int]
    byte_ids: np.ndarray  # token id of each byte within a word
    last_byte_ids: np.ndarray  # token id of each byte at the end of a word
    pair_keys: np.ndarray  # sorted keys of adjacent pairs that can end up in one token
    pair_ranks: (
        np.ndarray
    )  # merge rank per pair; NO_MERGE if one side needs another merge first
    merged_ids: np.ndarray  # token id produced by each merge, indexed by rank
    spellings: list[bytes]  # decoded bytes of each token, indexed by id
    separator: bytes  # inserted between decoded tokens


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into a sortable 64-bit key."""
    return left.astype(np.int64) << 32 | right


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file. Unsupported settings that would change the token ids raise
    :class:`InputError`. Truncation and padding are never applied.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    spec = json.loads(Path(folder, name).read_text(encoding="utf-8"))
    model = spec["model"]
    normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
    word_pattern = _get_word_pattern(
        _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
    )
    _check_supported(spec, normalizers, word_pattern)

    ids, alphabet = model["vocab"], _byte_alphabet()
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    left, right, merged = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).T
    _check_merge_order(left, right, merged, max(ids.values()) + 1)
    keys = _find_boundary_pairs(left, right, merged, max(ids.values()) + 1)
    ranks = np.full(len(keys), NO_MERGE, np.int32)
    ranks[np.searchsorted(keys, pair_key(left, right))] = np.arange(len(merged))

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    word_suffix = model["end_of_word_suffix"] or ""
    return Vocabulary(
        composes=_COMPOSE in normalizers,
        lowercases=_LOWERCASE in normalizers,
        word_pattern=word_pattern,
        special_ids=special_ids,
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        last_byte_ids=np.array(
            [ids[char + word_suffix] for char in alphabet], np.int32
        ),
        pair_keys=keys,
        pair_ranks=ranks,
        merged_ids=merged.copy(),
        spellings=_build_token_bytes(ids | special_ids, as_bytes=bool(spec["decoder"])),
        separator=b"" if spec["decoder"] else b" ",
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _get_word_pattern(steps: list[dict]) -> str:
    if steps and steps[-1]["type"] == "ByteLevel" and not steps[-1]["add_prefix_space"]:
        use_regex = steps[-1].get("use_regex", True)
        if steps[:-1] == ([] if use_regex else [_SPACELESS_SPLIT]):
            return BYTE_LEVEL_WORDS if use_regex else SPACELESS_WORDS
    raise InputError(f"unsupported pre-tokenizer: {steps}")


def _check_supported(spec: dict, normalizers: list[dict], word_pattern: str) -> None:
    # Collapsing whitespace is a no-op when the pre-tokenizer drops all whitespace anyway.
    supported = [_COMPOSE, _LOWERCASE] + [_COLLAPSE_WHITESPACE] * (
        word_pattern == SPACELESS_WORDS
    )
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip") + ("normalized",) * bool(normalizers)
    added_tokens = spec["added_tokens"]
    unsupported = [
        *(step["type"] for step in normalizers if step not in supported),
        *(option for option in options if spec["model"].get(option)),
        *(flag for token in added_tokens for flag in flags if token[flag]),
        *(
            token["content"]
            for token in added_tokens
            if set(token["content"]) & set(" \n.,")
        ),
        *(
            {step["type"] for step in _get_stage_steps(spec["decoder"], "decoders")}
            - {"ByteLevel"}
        ),
        *({spec["model"].get("type", "BPE")} - {"BPE"}),
    ]
    if unsupported:
        raise InputError(f"unsupported tokenizer settings: {', '.join(unsupported)}")


def _check_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that no merge enables an earlier one, so all occurrences of a pair can merge at once."""
    rank = np.arange(len(merged))
    rank_by_token = np.full(vocab_size, -1)
    rank_by_token[merged] = rank
    if (
        (rank_by_token[merged] != rank)
        | (rank_by_token[left] >= rank)
        | (rank_by_token[right] >= rank)
    ).any():
        raise InputError(
            "unsupported merges: each token must be made once, after its parts"
        )


def _find_boundary_pairs(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the keys of all pairs that span a merge boundary while its two sides are being built."""
    left_child, right_child = np.full((2, vocab_size), -1)
    left_child[merged], right_child[merged] = left, right
    keys = []
    while len(left):
        a, b = left, right
        while len(a):
            keys.append(pair_key(a, b))
            a = a[left_child[b] >= 0]
            b = left_child[b][left_child[b] >= 0]
        left, right = (
            right_child[left][right_child[left] >= 0],
            right[right_child[left] >= 0],
        )
    return np.unique(np.concatenate(keys))


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    return [chr(byte if is_visible[byte] else next(substitutes)) for byte in range(256)]


def _build_token_bytes(ids: dict[str, int], as_bytes: bool) -> list[bytes]:
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    token_bytes = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        is_byte_level = as_bytes and char_to_byte.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return token_bytes
