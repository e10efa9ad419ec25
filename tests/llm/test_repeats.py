"""Tests comparing suffix-array and substring deduplication with brute-force implementations."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrangle.llm import queries, substring_dedup, suffix_dedup
from quadrangle.llm.common.text import TextBuffer, WordBuffer
from quadrangle.llm.substring_dedup import Level, interior_names, remove_repeated_words
from quadrangle.llm.suffix_dedup import (
    PrefixFreeParse,
    remove_repeated_bytes,
    rank_spans,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    by_id,
    with_clashing_columns,
    documents,
    generate_text,
    generate_repetitive_corpus,
    sha256,
)


def spans(removed: list) -> list[tuple[int, int]]:
    return [tuple(span) for span in removed]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([b"\0", b"a" * 7, b"a", b"\xff"])).map(b"".join))
)
def test_byte_strings_are_ranked_lexicographically(strings):
    texts = TextBuffer(pa.array(strings, pa.binary()))
    ranks = rank_spans(texts, texts.offsets[:-1], texts.offsets[1:] - 1)
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


@pytest.mark.parametrize("length", [8, 9, 31, 100])
def test_prefix_free_parse_builds_suffix_array(monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "WINDOWS_AT_ONCE", 997)
    texts = TextBuffer(pa.array(generate_repetitive_corpus(length).values()))
    data = texts.data.tobytes()
    bounds = zip(texts.offsets, texts.offsets[1:])
    starts, _ = PrefixFreeParse(length, whole_characters=False).suffix_array(texts)
    assert sorted(starts) == [
        pos for start, end in bounds for pos in range(start, end - length)
    ]
    windows = [data[pos : pos + length] for pos in starts]
    assert windows == sorted(windows)


@pytest.mark.parametrize("width", [1, 2, 5, 13, 50])
def test_equal_windows_get_equal_interior_names_in_any_context(width):
    corpus = generate_repetitive_corpus(width).values()
    words = WordBuffer(TextBuffer(pa.array(corpus)))
    tokens = [word for text in corpus for word in brute_force.words(text)]
    starts, _ = words.windows(width)
    signatures = zip(*interior_names(Level(words.names(), words.starts), starts, width))
    windows = [" ".join(tokens[pos : pos + width]) for pos in starts]
    assert len(set(zip(windows, signatures))) == len(set(windows)) < len(windows)


def test_recompress_alternates_run_and_pair_compression():
    left, right = 0b100, 0b110
    symbols = np.array([left, left, left, right, left, right, right], np.uint64)
    runs = substring_dedup.recompress(Level(symbols, np.arange(8)), 0)
    assert runs.level.offsets.tolist() == [0, 3, 4, 5, 7]
    pairs = substring_dedup.recompress(Level(symbols, np.arange(8)), 1)
    assert pairs.level.offsets.tolist() == [0, 1, 2, 4, 6, 7]
    assert pairs.level.names[2] == pairs.level.names[3] not in (left, right)


@pytest.mark.parametrize(("length", "hot_count"), [(100, 20_000), (100, 4), (12, 30)])
def test_byte_dedup_is_independent_of_partitioning(spark, length, hot_count):
    corpus = generate_repetitive_corpus(hot_count)
    deduped_df = remove_repeated_bytes(
        documents(spark, corpus.items()), length, False, 2_000, hot_count
    )
    actual = {
        i: (text, spans(removed))
        for i, (text, removed) in by_id(deduped_df, "text", "removed").items()
    }
    assert actual == brute_force.repeated_bytes(corpus, length)


@pytest.mark.parametrize(("width", "hot_count"), [(13, 20_000), (13, 4), (3, 30)])
def test_word_dedup_is_independent_of_partitioning(spark, width, hot_count):
    corpus = generate_repetitive_corpus(hot_count)
    deduped_df = remove_repeated_words(
        documents(spark, corpus.items()), width, True, 2_000, hot_count
    )
    expected = brute_force.repeated_words(corpus, width)
    actual = {
        i: (text, spans(removed))
        for i, (text, removed) in by_id(deduped_df, "text", "removed").items()
    }
    assert actual == {
        i: (" ".join(kept_words), removed)
        for i, (kept_words, removed) in expected.items()
    }


def test_byte_dedup_respects_character_boundaries_and_handles_edge_cases(
    spark, no_broadcast
):
    # In UTF-8, "ä" and "Ĥ" share their last byte; "é" and "è" share their first.
    rows = [
        (1, "äabcdefgé"),
        (2, "xĤabcdefgèy"),
        (2, "zz"),
        (None, "abcdefgé"),
        (3, None),
    ]
    deduped_df = remove_repeated_bytes(
        with_clashing_columns(documents(spark, [*rows, *rows])), length=8
    )
    assert by_id(deduped_df, "text", "n_bytes", "block", "`x.y`") == {
        1: ("äabcdefgé", 11, "extra", "extra"),
        2: ("xy", 13, "extra", "extra"),
        3: ("", 0, "extra", "extra"),
    }


def test_word_dedup_removes_adjacent_whitespace_and_handles_edge_cases(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\ta  b\nc\n\ny a b c "),
        (3, "a b"),
        (4, None),
        (None, "x"),
    ]
    deduped_df = remove_repeated_words(
        with_clashing_columns(documents(spark, [*rows, *rows, (5, "a b")])), width=3
    )
    assert by_id(deduped_df, "text", "n_words", "copy") == {
        1: ("a b c a b c", 6, "extra"),
        2: (" x\ty ", 8, "extra"),
        3: ("a b", 2, "extra"),
        4: ("", 0, "extra"),
        5: ("a b", 2, "extra"),
    }


def test_detects_duplicate_of_long_document_suffix(spark):
    long_text = generate_text(Random(1), 250_000)
    corpus = {1: long_text, 2: f"{long_text[-300:]} and more"}
    docs_df = documents(spark, corpus.items())
    tails = {**corpus, 1: long_text[-400:]}
    byte_deduped = by_id(remove_repeated_bytes(docs_df, whole_characters=False), "text")
    assert byte_deduped == {1: long_text.encode(), 2: b" and more"}
    kept_words, _ = brute_force.repeated_words(tails)[2]
    assert by_id(remove_repeated_words(docs_df), "text") == {
        1: long_text,
        2: " ".join(kept_words),
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_dedup_returns_no_rows_for_empty_input(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_suffix_array_query_matches_brute_force_on_sample(
    spark, sample_dir, sample_corpus
):
    result_df = queries.suffix_array_dedup(spark, sample_dir)
    assert by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256") == {
        i: (
            size := len(sample_corpus[i].encode()),
            size - len(kept_bytes),
            len(removed),
            sha256(kept_bytes),
        )
        for i, (kept_bytes, removed) in brute_force.repeated_bytes(
            sample_corpus
        ).items()
    }


def test_substring_query_matches_brute_force_on_sample(
    spark, sample_dir, sample_corpus
):
    result_df = queries.substring_dedup(spark, sample_dir)
    word_counts = {i: len(brute_force.words(text)) for i, text in sample_corpus.items()}
    assert by_id(result_df, "n_words", "n_removed", "kept_sha256") == {
        i: (
            word_counts[i],
            word_counts[i] - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for i, (kept_words, _) in brute_force.repeated_words(sample_corpus).items()
    }
