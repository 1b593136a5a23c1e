"""Test BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.errors import InputError
from casetally.llm import bpe, queries
from casetally.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    load_reference_tokenizer,
    get_executed_plan,
    sha256,
)

TEXT_FRAGMENTS = [
    *"aabZ  \n\t.,'1!éΣ́ \x1f日😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return load_vocabulary(request.param), load_reference_tokenizer(request.param)


def test_encode_and_decode_match_reference_on_random_text(both):
    vocabulary, reference = both
    encoder = bpe.Encoder(vocabulary)
    decoder = bpe.Decoder(vocabulary)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert decoder.decode(ids, offsets) == [
            reference.decode(e, False) for e in expected
        ]

    assert_matches_reference()


def test_encode_matches_reference_across_unicode_code_points(both):
    vocabulary, reference = both
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{char}\u0323b {char}1 {char}{char}x" for char in characters]
    ids, _ = bpe.Encoder(vocabulary).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id for text in texts for token_id in reference.encode(text).ids
    ]


def test_round_trip_matches_reference_on_edge_case_and_long_texts(frame, both):
    vocabulary, reference = both
    long_word = "".join(random.Random(0).choices(ascii_lowercase, k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        "a" * 50_001,
        "abc" * 20_000,
        "word, " * 200_000,
    ]
    encoded_df = bpe.encode(frame(texts, "IDS"), vocabulary, keep=["doc_id", "IDS"])
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens"]
    rows = collect_by_id(bpe.decode(encoded_df, vocabulary, keep=encoded_df.columns))
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert (rows[i].n_tokens, rows[i].decoded) == (
            len(ids),
            reference.decode(ids, False),
        )


def test_decode_matches_reference_on_unknown_ids_and_partial_utf8(spark, both):
    vocabulary, reference = both
    ids = [99_999, 127, 64, 70_000, 300]
    rows = [(0, np.array(ids, "<u4").tobytes()), (1, None)]
    decoded = collect_by_id(
        bpe.decode(spark.createDataFrame(rows, "doc_id long, ids binary"), vocabulary)
    )
    assert (decoded[0].decoded, decoded[1].decoded) == (
        reference.decode(ids, False),
        "",
    )


def test_round_trip_handles_duplicate_rows_and_empty_input(frame, both):
    first, second = bpe.round_trip(frame(["a b", "a b"], ids=[4, 4]), both[0]).collect()
    assert first == second
    assert bpe.round_trip(frame([]), both[0]).count() == 0


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(InputError, match="NFKC"):
        load_vocabulary("other.json", str(tmp_path))


def test_token_digests_match_reference_without_shuffle(spark, sample_dir, sample_docs):
    reference = load_reference_tokenizer("word_bpe_49k.json")
    result_df = queries.token_digests(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    rows = collect_by_id(result_df)
    assert rows.keys() == sample_docs.keys()
    for doc_id, doc in sample_docs.items():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        digests = sha256(np.array(ids, "<u4").tobytes()), sha256(
            reference.decode(ids, False)
        )
        assert tuple(rows[doc_id]) == (doc_id, len(ids), *digests)
