"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrangle.llm import bpe, queries
from quadrangle.llm.common.text import flatten_bytes
from quadrangle.llm.transducer import (
    START_STATE,
    NondeterministicTransducer,
    Transducer,
    parse_ranks,
)
from tests.llm.corpora import (
    by_id,
    with_clashing_columns,
    documents,
    generate_text,
    sha256,
    table,
)
from tests.support import values

VOCABULARIES = "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def rank_file(name: str = VOCABULARIES[0]) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str = VOCABULARIES[0]) -> tiktoken.Encoding:
    ranks = parse_ranks(rank_file(name).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name: str = VOCABULARIES[0]) -> bpe.Tokenizer:
    return bpe.Tokenizer(parse_ranks(rank_file(name).read_bytes()))


def assert_encoding_matches_reference(
    texts: list[str], name: str = VOCABULARIES[0]
) -> None:
    ids, offsets = tokenizer(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [library(name).encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(st.lists(st.text() | st.text("  ''stlrevmdS\n\t1.é\xa0\x1c\x85中")))
def test_encoding_matches_tiktoken_for_arbitrary_text(name, texts):
    assert_encoding_matches_reference(texts, name)


def test_unicode_character_classes_match_tiktoken():
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    assert_encoding_matches_reference(
        ["".join(f"{chr(code_point)}'s" for code_point in code_points)]
    )


def test_encodes_long_pieces_and_special_tokens_as_ordinary_text():
    assert_encoding_matches_reference(
        ["a" * 20_001, " " * 3_000 + "x", "=-" * 999, "<|endoftext|>", ""]
    )


def test_emits_tokens_with_bounded_lookahead():
    transducer = NondeterministicTransducer({**SINGLE_BYTES, b"aa": 256, b"aaaa": 257})
    state = START_STATE
    emitted = []
    for bytes_read in range(1, 101):
        state, tokens = transducer.step(state, ord("a"))
        emitted += tokens
        assert bytes_read - 4 * len(emitted) <= 8
    assert set(emitted) == {257}


def test_transition_cache_is_lazy_and_bounded():
    transducer = Transducer(
        NondeterministicTransducer({**SINGLE_BYTES, b"bc": 256, b"ab": 257}),
        max_transitions=5,
    )

    def encode(piece: bytes) -> list[int]:
        return transducer.encode(*flatten_bytes(pa.array([piece])))[0].tolist()

    assert (encode(b"abc"), len(transducer)) == ([97, 256], 4)
    assert (encode(b"abc"), len(transducer)) == ([97, 256], 4)
    assert encode(b"abxyz") == [257, 120, 121, 122]
    assert (encode(b"b"), len(transducer)) == ([98], 2)


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**SINGLE_BYTES, b"abc": 256}])
def test_rejects_invalid_bpe_vocabulary(ranks):
    with pytest.raises(ValueError):
        NondeterministicTransducer(ranks)


@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe4"])
    )
)
def test_streaming_decode_matches_batch_decode(chunks):
    decoder = bpe.Utf8Decoder()
    streamed = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert streamed == b"".join(chunks).decode(errors="replace")


def test_decoder_emits_character_on_its_final_token():
    ids = np.array(library().encode_ordinary("\U0001f9ee"))
    assert list(tokenizer().decode(ids[:, None])) == ["", "", "\U0001f9ee", ""]


def test_round_trips_edge_case_rows(spark):
    shared_tokenizer = bpe.load_tokenizer(spark, str(rank_file()))
    rows = [
        (1, None),
        (2, ""),
        (None, "\0é 中"),
        (3, "x"),
        (3, "x"),
        (4, generate_text(Random(1), 200_000)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = bpe.decode(bpe.encode(docs_df, shared_tokenizer), shared_tokenizer)
    assert values(result_df, "tokens", "n_tokens", "decoded", "id") == [
        (ids := library().encode_ordinary(text or ""), len(ids), text or "", "extra")
        for _, text in rows
    ]
    assert bpe.round_trip(docs_df.limit(0), shared_tokenizer).collect() == []

    invalid_df = table(
        spark, "tokens array<int>", [(None,), ([64, None, -1, 10**6, 65],)]
    )
    assert values(bpe.decode(invalid_df, shared_tokenizer), "decoded") == [
        ("",),
        ("a\ufffd\ufffd\ufffdb",),
    ]


def test_bpe_query_matches_tiktoken_on_sample(spark, sample_dir, sample_corpus):
    result_df = queries.bpe_round_trip(spark, sample_dir)
    ids = {
        i: np.array(library().encode_ordinary(text), "<u4")
        for i, text in sample_corpus.items()
    }
    assert by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(ids[i]), sha256(ids[i].tobytes()), sha256(text))
        for i, text in sample_corpus.items()
    }
