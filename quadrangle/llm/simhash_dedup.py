"""Near-duplicate document detection using SimHash and multi-index hashing.

The 64-bit fingerprints are split into segments, each with its own lookup table. Two fingerprints
within the maximum Hamming distance are within a smaller radius in at least one segment, so probing
a small Hamming ball in each table finds every candidate pair (Norouzi, Punjani and Fleet, 2012).
Candidates are then verified using the full Hamming distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quadrangle.llm.common.arrays import (
    chunk_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from quadrangle.llm.common.components import component_roots, union_edges
from quadrangle.llm.common.rows import deduplicate_by_id
from quadrangle.llm.common.tasks import with_computed_columns
from quadrangle.llm.common.text import TextBuffer, WordBuffer
from quadrangle.llm.common.tiles import compare_in_tiles
from quadrangle.operators.joins import skew_aware_join
from quadrangle.sources.scratch import Scratch

BITS = 64
HASH_SEED = 42
CANDIDATE_BATCH_SIZE = 2**18
MIN_SHARD_BITS = 2
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = WordBuffer(TextBuffer(column))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    ends = (
        words.starts[
            np.minimum(first_word + shingle_words, words.offsets[text_idx + 1])
        ]
        - 1
    )
    spans = zip(words.starts[first_word].tolist(), ends.tolist())
    lowercased = words.data.tobytes().lower()
    hashes = np.array(
        [xxh64_intdigest(lowercased[start:end], HASH_SEED) for start, end in spans],
        "<u8",
    )

    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(column)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority, bitorder="little").view("<i8")]


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of ``text``, as a signed long.

    ASCII letters are lowercased. A bit is set if it is set in more than half of the XXH64 hashes of
    the word shingles. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts with no words get a fingerprint of zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, "fingerprint long", compute, F.col("text").cast("string")
    )


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_positions = (
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(range(width), n_bits)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_positions]


@dataclass(frozen=True)
class Segment:
    """A fingerprint bit range whose lookup table is sharded by its highest ``shard_bits`` bits."""

    shift: int
    key_bits: int
    shard_bits: int
    radius: int

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> self.shift & (1 << self.key_bits) - 1

    def shard(self) -> Column:
        high_bits = F.shiftrightunsigned("fingerprint", self.shift + self.key_bits)
        return high_bits.bitwiseAND((1 << self.shard_bits) - 1)


def _build_segments(count: int, max_distance: int, shard_bits: int) -> list[Segment]:
    """Build segments so that any pair within ``max_distance`` is within some segment's radius."""
    count = min(count, max_distance + 1)
    segments = []
    shift = 0
    for i in range(count):
        width = (BITS + i) // count
        radius = (max_distance + 1 + i) // count - 1
        prefix_bits = min(shard_bits, width)
        segments.append(Segment(shift, width - prefix_bits, prefix_bits, radius))
        shift += width
    return segments


def _route_to_shards(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    """Route each fingerprint to its own shard in every table and to shards within its Hamming ball.

    For each pair of neighbouring shards, probes go only to the lower-numbered one. The ``radius``
    column is the Hamming distance remaining for the key bits.
    """
    routes = [
        F.struct(
            F.lit(segment_idx).alias("segment"),
            segment.shard().alias("home"),
            segment.shard().bitwiseXOR(mask).alias("shard"),
            F.lit(segment.radius - mask.bit_count()).alias("radius"),
        )
        for segment_idx, segment in enumerate(segments)
        for mask in hamming_ball(segment.shard_bits, segment.radius)
    ]
    exploded = fingerprints.select("*", F.inline(F.array(*routes))).filter(
        "shard <= home"
    )
    cell_exprs = (
        f"shard * {len(segments)} + segment AS cell",
        "shard = home AS resident",
    )
    return exploded.selectExpr("id", "fingerprint", "segment", "radius", *cell_exprs)


def _probe_tile(
    tile: pa.Table,
    stored: slice,
    probing: slice,
    segments: list[Segment],
    max_distance: int,
) -> pa.Table:
    """Probe one block of a lookup table and return a spanning forest instead of all matching pairs."""
    segment = segments[tile["segment"][0].as_py()]
    ids = tile["id"].to_numpy()
    radii = tile["radius"].to_numpy()
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    keys = segment.keys(fingerprints)
    entries = np.argsort(keys[stored])
    probes = probing.start + np.argsort(keys[probing])
    sorted_keys = keys[entries]
    roots = np.arange(len(tile))

    for mask in hamming_ball(segment.key_bits, radii[probing].max(initial=0)):
        active_probes = probes[radii[probes] >= mask.bit_count()]
        starts = np.searchsorted(sorted_keys, keys[active_probes] ^ mask)
        counts = (
            np.searchsorted(sorted_keys, keys[active_probes] ^ mask, "right") - starts
        )
        for batch in chunk_by_size(counts, CANDIDATE_BATCH_SIZE):
            a = np.repeat(active_probes[batch], counts[batch])
            b = entries[concat_ranges(starts[batch], counts[batch])]
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            union_edges(roots, a[is_match], b[is_match])
    return pa.table({"a": ids, "b": ids[roots]}).filter(ids != ids[roots])


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int = 3,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. ``segments`` and ``block_rows``
    affect only partitioning, not the result. Each distinct fingerprint is searched once.

    Null and empty texts have a fingerprint of zero and are matched like any other. Rows with a null
    id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if not 0 <= max_distance < BITS or shingle_words < 1 or segments < 1:
        raise ValueError(
            "max_distance must be from 0 to 63, shingle_words and segments at least 1"
        )
    scratch = Scratch(docs.sparkSession, "simhash")
    texts = deduplicate_by_id(docs.selectExpr("CAST(doc_id AS long)", "text"))
    doc_fingerprints = scratch.store(
        with_fingerprints(texts, shingle_words).drop("text")
    )
    unique_fingerprints = scratch.store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )

    # Size shards to a quarter of a block to leave room for probes from other shards.
    shard_bits = max(
        MIN_SHARD_BITS, (4 * unique_fingerprints.count() // block_rows).bit_length()
    )
    index_segments = _build_segments(segments, max_distance, shard_bits)
    probe_tile = partial(
        _probe_tile, segments=index_segments, max_distance=max_distance
    )
    routed = _route_to_shards(unique_fingerprints, index_segments)
    edges = compare_in_tiles(routed, probe_tile, "a long, b long", block_rows, scratch)

    with_roots = unique_fingerprints.join(component_roots(edges, scratch), "id", "left")
    components = with_roots.select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    doc_components = skew_aware_join(
        doc_fingerprints, components, "fingerprint", "doc_id", "inner"
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep only the row with the smallest id in each component from ``simhash_components``."""
    components = simhash_components(docs, **options)
    duplicates = components.filter("doc_id != component_id").select(
        F.col("doc_id").alias("copy_id")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["copy_id"], "left_anti"
    )
