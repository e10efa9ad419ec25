"""Flat byte, word and character buffers for vectorized processing of text batches."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quadrangle.llm.common.arrays import (
    hash_pairs,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# A word is a run of anything but ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, NEWLINE = 0x20, 0x0A

LANE_BYTES = 8
SPAN_BATCH_SIZE = 2**15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary column and the offsets of its values."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each segment of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class ByteBuffer:
    """A byte buffer with vectorized access to spans. Spans may overlap."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(2 * LANE_BYTES, np.uint8)])
        self.data = padded[: len(data)]
        self._lanes = np.ndarray(len(data) + LANE_BYTES, "<u8", padded, strides=(1,))

    def lane(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the first eight bytes of each span as a zero-padded little-endian integer."""
        return self._lanes[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, LANE_BYTES)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span, deterministic across tasks."""
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), SPAN_BATCH_SIZE):
            batch = slice(batch_start, batch_start + SPAN_BATCH_SIZE)
            hashes[batch] = self._hashes(starts[batch], ends[batch] - starts[batch])
        return hashes

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = hash_pairs(~lengths, self.lane(starts, lengths))
        long_spans = np.flatnonzero(lengths > LANE_BYTES)
        extra_lanes = (lengths[long_spans] - 1) // LANE_BYTES
        span_ids = np.repeat(long_spans, extra_lanes)
        lane_offsets = LANE_BYTES * concat_ranges(1, extra_lanes)
        lane_hashes = hash_pairs(
            lane_offsets,
            self.lane(
                starts[span_ids] + lane_offsets, lengths[span_ids] - lane_offsets
            ),
        )
        hashes[long_spans] += np.add.reduceat(
            lane_hashes, lengths_to_offsets(extra_lanes)[:-1]
        )
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the spans as Arrow binary views. Only spans short enough to inline are copied."""
        lengths = ends - starts
        views = np.empty((len(starts), 2), np.uint64)
        views[:, 0] = self.lane(starts, lengths) << 32 | lengths.astype(np.uint64)
        inline = self.lane(starts + 4, lengths - 4)
        pointer = starts.astype(np.uint64) << 32
        views[:, 1] = np.where(lengths <= 12, inline, pointer)
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers)


class TextBuffer(ByteBuffer):
    """UTF-8 texts in one buffer, each terminated by a newline that is not part of the text."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self.offsets = flatten_bytes(terminated)
        super().__init__(data)


def _normalize_spacing(
    code_units: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the space-terminated words, their new offsets, and their starts in ``code_units``."""
    after_word = np.roll(in_word, 1)
    boundaries = np.flatnonzero(in_word != after_word)
    offsets = lengths_to_offsets(boundaries[1::2] - boundaries[::2] + 1)
    normalized = code_units[in_word | after_word]
    normalized[offsets[1:] - 1] = SPACE
    return normalized, offsets, boundaries[::2]


class WordBuffer(ByteBuffer):
    """The words of a batch of texts in one buffer, each followed by a single space.

    Word ``i`` starts at byte ``starts[i]`` in this buffer and at ``sources[i]`` in the source
    buffer. Text ``t`` contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: TextBuffer):
        in_word = (texts.data != SPACE) & ((texts.data < 0x09) | (texts.data > 0x0D))
        normalized, self.starts, self.sources = _normalize_spacing(texts.data, in_word)
        super().__init__(normalized)
        self.offsets = np.searchsorted(self.sources, texts.offsets)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hashes(self.starts[:-1], self.starts[1:] - 1)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every ``width``-word window in a text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), offsets_to_segment_ids(
            lengths_to_offsets(counts)
        )


def _all_code_points() -> str:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points.tobytes().decode("utf-32-le", "replace")


def all_unicode_characters() -> pa.Array:
    """Return every code point as a string, with surrogates replaced by U+FFFD."""
    data = np.frombuffer(_all_code_points().encode(), np.uint8)
    offsets = np.append(np.flatnonzero(is_character_start(data)), len(data))
    return to_binary_column(data, offsets).cast(pa.string())


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a mask of the code points that match a single-character regular expression."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{pattern}+", _all_code_points()):
        mask[match.start() : match.end()] = True
    return mask


@dataclass(frozen=True)
class CharacterBuffer:
    """Lowercased code points of the runs matching a character class, with a space after each run."""

    points: np.ndarray
    run_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, pattern: str) -> CharacterBuffer:
        texts = TextBuffer(pc.utf8_lower(column))
        code_points = decode_code_points(texts.data)
        offsets = lengths_to_offsets(
            segment_sums(is_character_start(texts.data), texts.offsets)
        )
        normalized, run_offsets, source_starts = _normalize_spacing(
            code_points, character_class(pattern)[code_points]
        )
        return cls(
            normalized,
            run_offsets,
            run_offsets[np.searchsorted(source_starts, offsets)],
        )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80
