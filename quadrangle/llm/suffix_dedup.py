"""Exact byte-level substring deduplication using suffix sorting on a prefix-free parse.

A rolling hash selects some short strings as triggers. A phrase is the text from one trigger to the
next, including both. Each corpus suffix is a phrase suffix followed by a suffix of the parse. The
phrase suffixes are prefix-free, so corpus suffixes sort first by the rank of their phrase suffix in
the suffix array of the phrase dictionary, and then by the rank of their parse suffix (Boucher,
Gagie, Kuhnle, Langmead, Manzini and Mun, 2019). Each distinct phrase is sorted only once.

Equal phrase suffixes end in the same trigger, so the dictionary and parse are sharded by trigger
and each shard is sorted independently. Suffixes whose trigger is unique in the corpus are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.arrays import (
    run_start_mask,
    factorize,
    span_coverage_mask,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from quadrangle.llm.common.passages import (
    BLOCK_BYTES,
    HOT_ANCHOR_THRESHOLD,
    Anchors,
    FrequencyLookup,
    Passages,
    DedupResult,
    remove_duplicate_spans,
    to_span_lists,
)
from quadrangle.llm.common.text import (
    LANE_BYTES,
    ByteBuffer,
    TextBuffer,
    to_binary_column,
    is_character_start,
)

GRAM_BYTES = 4
GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
MIN_LENGTH = 8
WINDOWS_AT_ONCE = 2**20


def rank_spans(buffer: ByteBuffer, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank each span by the number of lexicographically smaller spans, using 8-byte sort keys."""
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        remaining = np.minimum(ends[tied] - starts[tied] - depth, LANE_BYTES)
        # Pack seven data bytes and the remaining length, so a prefix sorts before longer strings.
        keys = buffer.lane(
            starts[tied] + depth, np.minimum(remaining, LANE_BYTES - 1)
        ).byteswap()
        keys |= remaining.astype(np.uint64)
        order = np.lexsort((keys, ranks[tied])) if depth else np.argsort(keys)
        tied, keys = tied[order], keys[order]
        old_group_start = run_start_mask(ranks[tied])
        new_group_start = old_group_start | run_start_mask(keys)
        positions = np.arange(len(tied))
        ranks[tied] += np.maximum.accumulate(positions * new_group_start)
        ranks[tied] -= np.maximum.accumulate(positions * old_group_start)
        tied = tied[
            ~(new_group_start & np.roll(new_group_start, -1))
            & (keys & 0xFF == LANE_BYTES)
        ]
        depth += LANE_BYTES - 1
    return ranks


def _equal_spans(
    buffer: ByteBuffer, a: np.ndarray, b: np.ndarray, length: int
) -> np.ndarray:
    equal = np.ones(len(a), bool)
    for depth in range(0, length, LANE_BYTES):
        equal &= buffer.lane(a + depth, length - depth) == buffer.lane(
            b + depth, length - depth
        )
    return equal


@dataclass(frozen=True)
class PrefixFreeParse:
    """Finds windows of ``length`` bytes that also occur earlier in the corpus."""

    length: int
    whole_characters: bool
    hot_count: int = HOT_ANCHOR_THRESHOLD
    within_document = True
    size_column = "n_bytes"

    @property
    def max_gap(self) -> int:
        """Maximum distance between trigger starts, chosen so every window contains a full trigger."""
        return (self.length - GRAM_BYTES + 1) // 2

    @property
    def trigger_bytes(self) -> int:
        return self.max_gap + GRAM_BYTES

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of substrings whose first or last n-gram has the minimum hash.

        These are closed syncmers (Edgar, 2021). Like the usual hash-modulo test, selection depends
        only on the substring. Unlike that test, it bounds the phrase length.
        """
        ngrams = np.ndarray(len(data) - GRAM_BYTES + 1, "<u4", data, strides=(1,))
        rolling_min = hashes = ngrams * GRAM_MULTIPLIER
        lookahead = 0
        while step := min(lookahead + 1, self.max_gap - lookahead):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            lookahead = lookahead + step
        return np.flatnonzero(
            np.minimum(hashes[:-lookahead], hashes[lookahead:]) == rolling_min
        )

    def parse(self, texts: TextBuffer) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each phrase's text index, first window offset, window count and end trigger offset."""
        for batch_start in range(0, len(texts.data) - self.length + 1, WINDOWS_AT_ONCE):
            batch_end = batch_start + WINDOWS_AT_ONCE
            trigger_pos = batch_start + self.triggers(
                texts.data[batch_start : batch_end + self.length - 1]
            )
            text_idx = np.searchsorted(texts.offsets, trigger_pos, "right") - 1
            first = np.maximum(
                np.append(batch_start, trigger_pos[:-1] + 1), texts.offsets[text_idx]
            )
            stop = np.minimum(
                np.minimum(trigger_pos + 1, batch_end),
                texts.offsets[text_idx + 1] - self.length,
            )
            yield tuple(
                values[first < stop]
                for values in (text_idx, first, stop - first, trigger_pos)
            )

    def anchors(self, texts: TextBuffer) -> Iterator[Anchors]:
        for *_, trigger_pos in self.parse(texts):
            yield Anchors(texts.hashes(trigger_pos, trigger_pos + self.trigger_bytes))

    def passages(
        self, texts: TextBuffer, frequency: FrequencyLookup
    ) -> Iterator[Passages]:
        """Yield each phrase whose trigger is not unique, extended to the end of its last window."""
        for text_idx, first, n_windows, trigger_pos in self.parse(texts):
            routing_keys = texts.hashes(trigger_pos, trigger_pos + self.trigger_bytes)
            trigger_counts = frequency(Anchors(routing_keys))
            is_hot = trigger_counts >= self.hot_count
            n_passages = np.where(is_hot, n_windows, trigger_counts > 1)
            phrase_idx = offsets_to_segment_ids(lengths_to_offsets(n_passages))
            start = concat_ranges(first, n_passages)
            end = start + np.where(is_hot, 1, n_windows)[phrase_idx] + self.length - 1
            routing_keys = routing_keys[phrase_idx]
            is_split = is_hot[phrase_idx]
            text_start = texts.offsets[text_idx[phrase_idx]]
            routing_keys[is_split] = texts.hashes(start[is_split], end[is_split])
            content = texts.spans(start, end)
            yield Passages(
                text_idx[phrase_idx],
                start - text_start,
                end - text_start,
                routing_keys,
                content,
            )

    def suffix_array(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of all windows in lexicographic order, with their phrase suffix ranks."""
        _, first, n_windows, trigger_pos = map(np.concatenate, zip(*self.parse(texts)))
        phrase_ends = trigger_pos + self.trigger_bytes
        phrase_codes, dictionary = factorize(texts.spans(first, phrase_ends))
        n_suffixes = trigger_pos[dictionary] - first[dictionary] + 1
        suffix_starts = concat_ranges(first[dictionary], n_suffixes)
        suffix_ranks = rank_spans(
            texts, suffix_starts, np.repeat(phrase_ends[dictionary], n_suffixes)
        )
        suffix_ranks = suffix_ranks[
            concat_ranges(lengths_to_offsets(n_suffixes)[phrase_codes], n_windows)
        ]
        # Phrases are also prefix-free, so parse suffixes sort in the same order as their raw bytes.
        parse_ranks = rank_spans(
            texts, trigger_pos, first + n_windows + self.length - 1
        )
        order = np.argsort(
            suffix_ranks * len(first) + np.repeat(parse_ranks, n_windows)
        )
        return concat_ranges(first, n_windows)[order], suffix_ranks[order]

    def repeats(
        self, passages: TextBuffer, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the spans of duplicate windows, excluding each window's first occurrence.

        Identical windows are adjacent in the suffix array, so only neighbours are compared.
        """
        starts, suffix_ranks = self.suffix_array(passages)
        is_group_start = run_start_mask(suffix_ranks)
        candidates = np.flatnonzero(~is_group_start)
        is_group_start[candidates] = ~_equal_spans(
            passages, starts[candidates - 1], starts[candidates], self.length
        )
        earliest_starts = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
        duplicate_starts = starts[
            starts > earliest_starts[np.cumsum(is_group_start) - 1]
        ]
        start, end = merge_spans(duplicate_starts, duplicate_starts + self.length)
        passage_idx = np.searchsorted(passages.offsets, start, "right") - 1
        return (
            passage_idx,
            start - passages.offsets[passage_idx],
            end - passages.offsets[passage_idx],
        )

    def cut(self, texts: TextBuffer, dedup_result: DedupResult) -> list:
        text_idx, start, end = dedup_result.spans(
            np.diff(texts.offsets) - 1, self.length
        )
        start = start + texts.offsets[text_idx]
        end = end + texts.offsets[text_idx]
        for _ in range(3 if self.whole_characters else 0):
            start -= ~is_character_start(texts.data[start]) & (
                start > texts.offsets[text_idx]
            )
            end += ~is_character_start(texts.data[end])
        start, end = merge_spans(start, end)
        keep_mask = ~span_coverage_mask(len(texts.data), start, end)
        keep_mask[texts.offsets[1:] - 1] = False
        cumulative_removed = lengths_to_offsets(end - start)[
            np.searchsorted(start, texts.offsets)
        ]
        output_offsets = (
            texts.offsets - np.arange(len(texts.offsets)) - cumulative_removed
        )
        deduplicated = to_binary_column(texts.data[keep_mask], output_offsets)
        return [
            deduplicated,
            np.diff(texts.offsets) - 1,
            to_span_lists(start, end, texts.offsets),
        ]


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = True,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from ``text`` every substring of ``length`` UTF-8 bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or at a smaller offset in the
    same document. Substrings are matched against the original input, may overlap, and never cross
    document boundaries. Adds ``n_bytes``, the original size, and ``removed``, the maximal removed
    byte spans as ``start`` and exclusive ``end``.

    Partially covered characters are removed entirely. If ``whole_characters`` is false, only the
    covered bytes are removed and ``text`` is returned as binary. ``block_bytes`` and ``hot_count``
    affect only partitioning, not the result.

    Null texts become empty, as do later duplicates of a text with at least ``length`` bytes. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns pass through.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH} bytes")
    deduplicated = remove_duplicate_spans(
        docs, PrefixFreeParse(length, whole_characters, hot_count), block_bytes
    )
    return (
        deduplicated.withColumn("text", F.col("text").cast("string"))
        if whole_characters
        else deduplicated
    )
