"""Byte-level byte-pair encoding (BPE) and decoding of documents with a given vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from quadrangle.llm.common.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_sums,
)
from quadrangle.llm.common.tasks import sanitize_text, with_computed_columns
from quadrangle.llm.common.text import (
    SPACE,
    to_binary_column,
    character_class,
    decode_code_points,
    all_unicode_characters,
    flatten_bytes,
    is_character_start,
)
from quadrangle.llm.transducer import (
    NondeterministicTransducer,
    Transducer,
    parse_ranks,
)
from quadrangle.sources.storage import StoragePath

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"
OTHER, LETTER, NUMBER, WHITE = range(4)

TOKEN_BATCH_SIZE = 4_096


@cache
def _build_character_classes() -> np.ndarray:
    # Arrow matches the Unicode version of common tokenizer libraries; ``regex`` uses a newer one.
    characters = all_unicode_characters()
    is_letter = np.asarray(pc.utf8_is_alpha(characters))
    is_numeric = pc.utf8_is_numeric(characters)
    class_masks = [
        is_letter,
        np.asarray(is_numeric),
        character_class(r"\p{White_Space}"),
    ]
    return np.select(class_masks, [LETTER, NUMBER, WHITE], OTHER).astype(np.uint8)


def pretoken_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of ``SPLIT_PATTERN`` matches in each concatenated UTF-8 text."""
    code_points = decode_code_points(data)
    byte_offsets = np.append(np.flatnonzero(is_character_start(data)), len(data))
    classes = _build_character_classes()[code_points]
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[np.searchsorted(byte_offsets, offsets)] = True
    is_start = np.append(run_start_mask(classes), True) | is_boundary

    # Split the last whitespace character before a word from its run; a space attaches to the word.
    is_whitespace = classes == WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != SPACE

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return byte_offsets[np.flatnonzero(is_start)]


class Utf8Decoder:
    """Incremental UTF-8 decoder for arbitrary chunks, such as tokens that end mid-character.

    The bytes of an incomplete character are buffered. Malformed input becomes U+FFFD.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Consume ``chunk`` and return the characters it completes."""
        data = self._unfinished + chunk
        pending = 0
        remaining = 0
        # A character has at most four bytes, so the last three bytes determine the next state.
        for byte in data[-3:]:
            if byte >= 0xC0:
                pending = 1
                remaining = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif byte >= 0x80 and remaining > 1:
                pending, remaining = pending + 1, remaining - 1
            else:
                pending, remaining = 0, 0
        complete, self._unfinished = (
            data[: len(data) - pending],
            data[len(data) - pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        buffered, self._unfinished = self._unfinished, b""
        return buffered.decode(errors="replace")


class Tokenizer:
    """BPE tokenizer for a compiled vocabulary. Each worker lazily determinises its own copy."""

    def __init__(self, ranks: dict[bytes, int]):
        self._guesser = NondeterministicTransducer(ranks)

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self._guesser)

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._guesser.ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Each distinct pre-token is encoded once."""
        data, offsets = flatten_bytes(texts)
        splits = pretoken_offsets(data, offsets)
        pretokens = to_binary_column(data, splits).dictionary_encode()
        ids, counts = self.transducer.encode(*flatten_bytes(pretokens.dictionary))
        encoded = to_binary_column(ids.astype("<i4"), lengths_to_offsets(counts)).take(
            pretokens.indices
        )
        tokens_per_text = segment_sums(
            counts[pretokens.indices.to_numpy()], np.searchsorted(splits, offsets)
        )
        return flatten_bytes(encoded)[0].view("<i4"), lengths_to_offsets(
            tokens_per_text
        )

    def decode(self, batches: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode batches of token ids into a stream of text. Unknown ids become U+FFFD."""
        decoder = Utf8Decoder()
        unknown_id = len(self._spellings) - 1
        for ids in batches:
            tokens = self._spellings.take(np.minimum(ids.astype(np.uint32), unknown_id))
            tokens = (
                tokens.fill_null("\ufffd".encode()) if tokens.null_count else tokens
            )
            yield decoder.feed(flatten_bytes(tokens)[0].tobytes())
        yield decoder.finish()


def load_tokenizer(spark: SparkSession, rank_file: str) -> Broadcast:
    """Build and broadcast a tokenizer from a rank file on any file system Spark can read."""
    path = StoragePath(spark, rank_file)
    with closing(path.file_system.open(path.hadoop_path)) as stream:
        ranks = parse_ranks(bytes(stream.readAllBytes()))
    return spark.sparkContext.broadcast(Tokenizer(ranks))


def _encode(tokenizer: Tokenizer, texts: pa.Array, packed: bool) -> list:
    ids, offsets = tokenizer.encode(texts)
    tokens = (
        to_binary_column(ids, offsets)
        if packed
        else pa.ListArray.from_arrays(offsets, ids)
    )
    return [tokens, np.diff(offsets)]


def _decode(tokenizer: Tokenizer, tokens: pa.Array) -> list[str]:
    if pa.types.is_nested(tokens.type):
        offsets = lengths_to_offsets(
            pc.list_value_length(tokens).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(tokens).fill_null(-1).to_numpy()
    else:
        data, byte_offsets = flatten_bytes(tokens.fill_null(b""))
        if (byte_offsets % 4).any():
            raise ValueError("packed tokens must have four bytes each")
        ids, offsets = data.view("<u4"), byte_offsets // 4

    def iter_batches(start: int, end: int) -> Iterator[np.ndarray]:
        return (
            ids[i : min(i + TOKEN_BATCH_SIZE, end)]
            for i in range(start, end, TOKEN_BATCH_SIZE)
        )

    return [
        "".join(tokenizer.decode(iter_batches(*span)))
        for span in zip(offsets, offsets[1:])
    ]


def _token_schema(packed: bool) -> str:
    return f"tokens {'binary' if packed else 'array<int>'}, n_tokens long"


def encode(docs: DataFrame, tokenizer: Broadcast, packed: bool = False) -> DataFrame:
    """Tokenize ``text`` and add the ``tokens`` and ``n_tokens`` columns, without a shuffle.

    ``tokens`` is an array of ids or, if ``packed``, the little-endian uint32 format that trainers
    read. Special tokens are treated as ordinary text. Null or empty text produces no tokens. Each
    row is encoded independently, regardless of its id, and other columns pass through.
    """
    return with_computed_columns(
        docs,
        _token_schema(packed),
        lambda texts: _encode(tokenizer.value, texts, packed),
        sanitize_text(),
    )


def decode(df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Decode ``tokens``, in array or packed format, into a ``decoded`` text column.

    Null ``tokens`` decode to an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """
    return with_computed_columns(
        df,
        "decoded string",
        lambda tokens: [_decode(tokenizer.value, tokens)],
        "tokens",
    )


def round_trip(
    docs: DataFrame, tokenizer: Broadcast, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass to show that tokenization is lossless."""

    def encode_and_decode(texts: pa.Array) -> list:
        tokens, counts = _encode(tokenizer.value, texts, packed)
        return [tokens, counts, _decode(tokenizer.value, tokens)]

    return with_computed_columns(
        docs,
        f"{_token_schema(packed)}, decoded string",
        encode_and_decode,
        sanitize_text(),
    )
