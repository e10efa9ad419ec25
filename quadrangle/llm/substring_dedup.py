"""Exact cross-document deduplication of word sequences using recompression.

Each round replaces runs of one symbol, or pairs of a left and a right symbol, with new symbols
(Jeż, 2015). A symbol is identified by a hash of its children, and one bit of that hash makes it a
left or right symbol, so all tasks agree without shuffling a dictionary in every round. Every
occurrence of a window is compressed identically, except at its boundaries, where symbols may merge
with their neighbours. The remaining interior gives each window two keys shared by all its copies:

- The *core* is the hash of the interior in the last round where it is still long enough to be rare.
  A window whose core is unique in the corpus is also unique, which filters out most of the text.
- The *top* is the highest-level symbol created inside the window. The remaining windows are grouped
  by this key, which many adjacent windows share, and then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.arrays import (
    run_start_mask,
    factorize,
    span_coverage_mask,
    hash_pairs,
    merge_spans,
    lengths_to_offsets,
    segment_sums,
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
from quadrangle.llm.common.text import TextBuffer, WordBuffer, to_binary_column

# Run compression trims both ends of every interior, so several pair rounds follow each run round.
PAIR_ROUNDS = 4
MIN_CORE_BYTES = 30
# Repeats within a document are not removed, so a core is counted again for the same document only
# if it repeats often enough to skew a task.
REPEATS_PER_COUNT = 16
WINDOWS_AT_ONCE = 2**15


@dataclass(frozen=True)
class Level:
    """The symbols at one recompression level: their hashes (``names``) and byte offsets."""

    names: np.ndarray
    offsets: np.ndarray

    def sequence_names(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash each symbol sequence from ``first`` to ``last``, inclusive."""
        prefix_sums = np.cumsum(hash_pairs(np.roll(self.names, 1), self.names))
        return self.names[first] + prefix_sums[last] - prefix_sums[first]


@dataclass(frozen=True)
class RecompressionRound:
    """The result of applying one recompression round to a level.

    An interior from symbol ``i`` to ``j`` maps to ``first[i]`` through ``last[j]`` in the new level.
    This excludes boundary symbols that could have merged with an outside symbol, even if they did not.
    """

    level: Level
    is_new: np.ndarray
    first: np.ndarray
    last: np.ndarray


def recompress(level: Level, round_idx: int) -> RecompressionRound:
    """Merge either runs of equal symbols or left-right pairs, depending on ``round_idx``."""
    symbols = level.names
    is_run_round = round_idx % (PAIR_ROUNDS + 1) == 0
    if is_run_round:
        is_group_start = run_start_mask(symbols)
        can_merge_previous = True
        can_merge_next = True
    else:
        can_merge_previous = (symbols >> round_idx % 64 & 1).astype(bool)
        can_merge_next = ~can_merge_previous
        is_group_start = np.append(True, can_merge_previous[:-1] | can_merge_next[1:])
    offsets = np.append(np.flatnonzero(is_group_start), len(symbols))
    sizes = np.diff(offsets)
    merged = symbols[offsets[:-1]]
    new_idx = np.flatnonzero(sizes > 1)
    merged[new_idx] = hash_pairs(
        merged[new_idx],
        sizes[new_idx] if is_run_round else symbols[offsets[new_idx] + 1],
    )
    parent = np.cumsum(is_group_start) - 1
    next_level = Level(merged, level.offsets[offsets])
    return RecompressionRound(
        next_level, sizes > 1, parent + can_merge_previous, parent - can_merge_next
    )


def interior_names(
    level: Level, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core and top keys of each ``width``-word window. Both depend only on its words."""
    window_idx = np.arange(len(starts))
    first = starts
    last = starts + width - 1
    core_keys = level.sequence_names(first, last)
    top_keys = core_keys.copy()
    for round_idx in count():
        if not len(window_idx):
            return core_keys, top_keys
        result = recompress(level, round_idx)
        level = result.level
        first = result.first[first]
        last = result.last[last]
        non_empty = np.flatnonzero(first <= last)
        window_idx = window_idx[non_empty]
        first = first[non_empty]
        last = last[non_empty]

        long_enough = np.flatnonzero(
            level.offsets[last + 1] - level.offsets[first] >= MIN_CORE_BYTES
        )
        core_keys[window_idx[long_enough]] = level.sequence_names(
            first[long_enough], last[long_enough]
        )
        last_new_idx = (
            np.maximum.accumulate((np.arange(len(level.names)) + 1) * result.is_new)[
                last
            ]
            - 1
        )
        with_new_symbol = np.flatnonzero(last_new_idx >= first)
        top_keys[window_idx[with_new_symbol]] = level.names[
            last_new_idx[with_new_symbol]
        ]


@dataclass(frozen=True)
class Recompression:
    """Finds windows of ``width`` words that also occur in a document with a smaller id."""

    width: int
    single_spaced: bool
    hot_count: int = HOT_ANCHOR_THRESHOLD
    within_document = False
    size_column = "n_words"

    def _windows(self, words: WordBuffer) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each window's text index, first word index, core key and top key, in batches."""
        word_hashes, (starts, text_idx) = words.names(), words.windows(self.width)
        for batch_offset in range(0, len(starts), WINDOWS_AT_ONCE):
            batch = slice(batch_offset, batch_offset + WINDOWS_AT_ONCE)
            start = starts[batch]
            stop = start[-1] + self.width
            base_level = Level(
                word_hashes[start[0] : stop], words.starts[start[0] : stop + 1]
            )
            yield text_idx[batch], start, *interior_names(
                base_level, start - start[0], self.width
            )

    def anchors(self, texts: TextBuffer) -> Iterator[Anchors]:
        for text_idx, _, core_keys, top_keys in self._windows(WordBuffer(texts)):
            run_starts = np.flatnonzero(
                run_start_mask(core_keys) | run_start_mask(text_idx)
            )
            codes, first_idx = factorize(
                hash_pairs(text_idx[run_starts], core_keys[run_starts])
            )
            counts = 1 + np.bincount(codes) // REPEATS_PER_COUNT
            yield Anchors(np.repeat(core_keys[run_starts[first_idx]], counts))
            yield Anchors(
                top_keys[run_start_mask(top_keys) | run_start_mask(text_idx)],
                only_if_hot=True,
            )

    def passages(
        self, texts: TextBuffer, frequency: FrequencyLookup
    ) -> Iterator[Passages]:
        """Yield runs of consecutive windows whose core keys are not unique.

        Windows are routed by top key. To limit skew, a hot top key falls back to the core key, and
        if that is also hot, to a hash of the window's words.
        """
        words = WordBuffer(texts)
        for text_idx, start, core_keys, top_keys in self._windows(words):
            core_counts = frequency(Anchors(core_keys))
            candidates = np.flatnonzero(core_counts > 1)
            text_idx = text_idx[candidates]
            start = start[candidates]
            top_keys = top_keys[candidates]
            is_hot_top = (
                frequency(Anchors(top_keys, only_if_hot=True)) >= self.hot_count
            )
            routing_keys = np.where(is_hot_top, core_keys[candidates], top_keys)
            both_hot = np.flatnonzero(
                is_hot_top & (core_counts[candidates] >= self.hot_count)
            )
            routing_keys[both_hot] = words.hashes(
                *self._bytes(words, start[both_hot], start[both_hot])
            )

            is_run_start = (
                run_start_mask(routing_keys)
                | run_start_mask(text_idx)
                | run_start_mask(start - np.arange(len(start)))
            )
            first = start[is_run_start]
            last = start[np.roll(is_run_start, -1)]
            content = words.spans(*self._bytes(words, first, last))
            end = last + self.width
            text_start = words.offsets[text_idx[is_run_start]]
            yield Passages(
                text_idx[is_run_start],
                first - text_start,
                end - text_start,
                routing_keys[is_run_start],
                content,
            )

    def _bytes(
        self, words: WordBuffer, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return words.starts[first], words.starts[last + self.width] - 1

    def repeats(
        self, passages: TextBuffer, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compare windows word by word and return the spans that duplicate an earlier document."""
        words = WordBuffer(passages)
        starts, passage_idx = words.windows(self.width)
        window_codes, first_idx = factorize(
            words.spans(*self._bytes(words, starts, starts))
        )
        is_duplicate = (
            doc_ids[passage_idx] > doc_ids[passage_idx[first_idx[window_codes]]]
        )
        # Pad each passage by one position so that spans from adjacent passages are not merged.
        padded_starts = (starts + passage_idx)[is_duplicate]
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        start, end = merge_spans(padded_starts, padded_starts + self.width)
        passage_idx = np.searchsorted(padded_offsets, start, "right") - 1
        return (
            passage_idx,
            start - padded_offsets[passage_idx],
            end - padded_offsets[passage_idx],
        )

    def cut(self, texts: TextBuffer, dedup_result: DedupResult) -> list:
        words = WordBuffer(texts)
        text_idx, start, end = dedup_result.spans(np.diff(words.offsets), self.width)
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        removed = to_span_lists(
            *merge_spans(
                padded_offsets[text_idx] + start, padded_offsets[text_idx] + end
            ),
            padded_offsets,
        )
        first = words.offsets[text_idx] + start
        stop = words.offsets[text_idx] + end
        if self.single_spaced:
            data = words.data
            text_offsets = words.starts[words.offsets]
            removed_byte_spans = words.starts[first], words.starts[stop]
        else:
            data, text_offsets = texts.data, texts.offsets
            next_word_start = np.append(words.sources, len(data))[stop]
            removed_byte_spans = words.sources[first], np.minimum(
                next_word_start, text_offsets[text_idx + 1] - 1
            )
        deduplicated = _strip_trailing_separator(
            data, ~span_coverage_mask(len(data), *removed_byte_spans), text_offsets
        )
        return [deduplicated, np.diff(words.offsets), removed]


def _strip_trailing_separator(
    data: np.ndarray, keep_mask: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Return each text's bytes selected by ``keep_mask``, without the trailing separator."""
    sizes = segment_sums(keep_mask, text_offsets)
    stripped = np.delete(data[keep_mask], np.cumsum(sizes)[sizes > 0] - 1)
    return to_binary_column(stripped, lengths_to_offsets(np.maximum(sizes - 1, 0)))


def remove_repeated_words(
    docs: DataFrame,
    width: int = 13,
    single_spaced: bool = False,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``width`` words that occurs in an earlier document.

    An earlier document is one with a smaller ``doc_id``; repeats within a document are kept. Words
    are compared without normalization, ignoring the whitespace between them, and always against the
    original input. Adds ``n_words``, the original word count, and ``removed``, the maximal removed
    word spans as ``start`` and exclusive ``end``. A word is removed with its trailing whitespace;
    with ``single_spaced``, the remaining words are joined by single spaces. ``block_bytes`` and
    ``hot_count`` affect only partitioning, not the result.

    Null texts become empty, and a later duplicate of a text with at least ``width`` words loses all
    its words. Rows with a null id are dropped, the rest are deduplicated by id, and other columns
    pass through.
    """
    if width < 1:
        raise ValueError("width must be at least one word")
    deduplicated = remove_duplicate_spans(
        docs, Recompression(width, single_spaced, hot_count), block_bytes
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))
