"""Shuffle pipeline for finding and removing duplicate passages across a corpus.

Documents are hash-partitioned into blocks of a few megabytes. That single shuffle of the text is
read three times: to count window anchors, to emit the passages whose anchors occur more than once,
and to remove the duplicate spans. Anchors only select candidates, which are then compared byte for
byte, so a hash collision costs time but never changes the result. Among documents with the same
SHA-256 digest only the first is searched, since every window of the others is a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quadrangle.llm.common.arrays import (
    run_start_mask,
    factorize,
    lengths_to_offsets,
    find_sorted_indices,
    segment_sums,
)
from quadrangle.llm.common.rows import deduplicate_by_id
from quadrangle.llm.common.tasks import ROW_OVERHEAD_BYTES, ship_package
from quadrangle.llm.common.text import TextBuffer, to_binary_column, flatten_bytes
from quadrangle.sources.scratch import Scratch

BLOCK_BYTES = 2**22
# Comparing a passage takes more memory than finding it, so shards are smaller than blocks.
SHARDS_PER_BLOCK = 4
# An anchor this frequent would skew one task, so its windows are partitioned individually.
HOT_ANCHOR_THRESHOLD = 20_000
MAX_COUNT = np.iinfo(np.uint16).max
MIN_BUFFERED_PASSAGES = 2**17

_ANCHOR_COUNT_SCHEMA = pa.schema(
    dict(block=pa.int64(), bucket=pa.int64(), tags=pa.binary(), counts=pa.binary())
)
_SPAN_SCHEMA = pa.schema(dict(doc_id=pa.int64(), start=pa.int64(), end=pa.int64()))
_PASSAGE_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("shard", pa.int64()), ("bytes", pa.binary())]
)


@dataclass(frozen=True)
class Anchors:
    """Hashes to count across the corpus. With ``only_if_hot``, non-hot counts are reported as 1."""

    hashes: np.ndarray
    only_if_hot: bool = False

    def keys(self, num_buckets: int) -> np.ndarray:
        """Pack a bucket (high 32 bits) and a tag (low 32 bits) whose last bit is ``only_if_hot``."""
        bucket = (self.hashes >> 32) * np.uint64(num_buckets) >> 32
        return bucket << 32 | self.hashes & 0xFFFFFFFE | int(self.only_if_hot)


FrequencyLookup = Callable[[Anchors], np.ndarray]


@dataclass(frozen=True)
class Passages:
    """Runs of adjacent windows, each with its text index, span, partitioning hash and content."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    route: np.ndarray
    content: pa.Array


@dataclass(frozen=True)
class DedupResult:
    """Duplicate spans in a batch of texts, and a mask of exact duplicates of earlier texts."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    is_copy: np.ndarray

    def spans(self, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of every span to remove.

        Exact duplicates are included in full if they are at least one window long.
        """
        duplicate_indices = np.flatnonzero(self.is_copy & (sizes >= window))
        matched_spans = (self.text, self.start, self.end)
        full_spans = (
            duplicate_indices,
            0 * duplicate_indices,
            sizes[duplicate_indices],
        )
        return tuple(map(np.append, matched_spans, full_spans))


class DedupMethod(Protocol):
    """Strategy for finding duplicate windows. Offsets are per text, in the strategy's own unit."""

    within_document: bool
    size_column: str
    hot_count: int

    def anchors(self, texts: TextBuffer) -> Iterable[Anchors]:
        """Return anchors such that every duplicate window has one that occurs more than once."""

    def passages(
        self, texts: TextBuffer, frequency: FrequencyLookup
    ) -> Iterable[Passages]:
        """Return candidate duplicate windows. Equal windows must have the same ``route``."""

    def repeats(
        self, passages: TextBuffer, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Given passages in corpus order, return each duplicate span's passage index, start and end."""

    def cut(self, texts: TextBuffer, duplicates: DedupResult) -> Sequence:
        """Return each text's remaining bytes, original size and removed spans (``to_span_lists``)."""


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list per text, relative to its entry in ``text_offsets``."""
    offsets = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)


def _unpack_anchor_counts(
    anchor_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (tags, offsets), (counts, _) = flatten_bytes(anchor_counts["tags"]), flatten_bytes(
        anchor_counts["counts"]
    )
    return tags.view(np.uint32), counts.view(np.uint16), offsets // 4


def _pack_anchor_counts(
    block, bucket, tags: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    packed = tags.astype(np.uint32), np.minimum(counts, MAX_COUNT).astype(np.uint16)
    return pa.table(
        [block, bucket, *(to_binary_column(a, offsets) for a in packed)],
        schema=_ANCHOR_COUNT_SCHEMA,
    )


def _get_searchable_texts(block: pa.Table) -> TextBuffer:
    return TextBuffer(pc.if_else(block["copy"], b"", block["text"]))


def _count_block_anchors(
    block: pa.Table, method: DedupMethod, num_buckets: int
) -> pa.Table:
    """Count each distinct anchor in a block, returning one row per bucket."""
    keys = (
        anchors.keys(num_buckets)
        for anchors in method.anchors(_get_searchable_texts(block))
    )
    keys, counts = np.unique(
        np.concatenate([np.empty(0, np.uint64), *keys]), return_counts=True
    )
    bucket_starts = np.flatnonzero(run_start_mask(keys >> 32))
    block_ids = np.full(len(bucket_starts), block["block"][0].as_py())
    return _pack_anchor_counts(
        block_ids,
        keys[bucket_starts] >> 32,
        keys,
        counts,
        np.append(bucket_starts, len(keys)),
    )


def _find_repeated_anchors(anchor_counts: pa.Table, hot_count: int) -> pa.Table:
    """Return the corpus-wide counts of each block's anchors, omitting those that occur once."""
    tags, counts, offsets = _unpack_anchor_counts(anchor_counts)
    anchor_ids, _ = factorize(tags)
    totals = np.bincount(anchor_ids, counts)[anchor_ids]
    is_repeated = totals >= np.where(tags & 1, hot_count, 2)
    sizes = segment_sums(is_repeated, offsets)
    key_columns = anchor_counts["block"], anchor_counts["bucket"]
    return _pack_anchor_counts(
        *key_columns, tags[is_repeated], totals[is_repeated], lengths_to_offsets(sizes)
    ).filter(sizes > 0)


class _PassageDeduplicator:
    """Buffers passages and periodically drops exact duplicates to save memory."""

    def __init__(self, within_document: bool):
        self._within_document = within_document
        self.passages = _PASSAGE_SCHEMA.empty_table()

    def sift(self, batches: Iterable[pa.Table]) -> Iterator[pa.Table]:
        """Yield the spans of exact duplicates, leaving the rest in ``passages`` in corpus order."""
        pending = []
        for passages in batches:
            is_known_duplicate = pc.is_null(passages["bytes"])
            yield passages.select(_SPAN_SCHEMA.names).filter(is_known_duplicate)
            pending.append(passages.filter(pc.invert(is_known_duplicate)))
            if sum(map(len, pending)) >= max(len(self.passages), MIN_BUFFERED_PASSAGES):
                yield self._copies(pending)
                pending = []
        yield self._copies(pending)

    def _copies(self, pending: list[pa.Table]) -> pa.Table:
        corpus_order = [("doc_id", "ascending"), ("start", "ascending")]
        combined = pa.concat_tables([self.passages, *pending]).sort_by(corpus_order)
        content_ids, first_indices = factorize(combined["bytes"].combine_chunks())
        positions = (
            np.arange(len(combined))
            if self._within_document
            else combined["doc_id"].to_numpy()
        )
        is_duplicate = positions[first_indices[content_ids]] < positions
        self.passages = combined.filter(~is_duplicate)
        return combined.select(_SPAN_SCHEMA.names).filter(is_duplicate)


def _emit_candidate_passages(
    block: pa.Table, repeated_anchors: pa.Table, method: DedupMethod, num_blocks: int
) -> pa.Table:
    """Return a block's candidate passages. Duplicates within the block are emitted with null bytes."""
    if not len(repeated_anchors):
        return _PASSAGE_SCHEMA.empty_table()
    repeated_anchors = repeated_anchors.sort_by("bucket")
    tags, counts, offsets = _unpack_anchor_counts(repeated_anchors)
    buckets = np.repeat(
        repeated_anchors["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    repeated_keys, counts = buckets << 32 | tags, np.append(counts, 1)
    doc_ids = block["doc_id"].to_numpy()

    def lookup_frequency(anchors: Anchors) -> np.ndarray:
        keys = anchors.keys(num_blocks)
        is_run_start = run_start_mask(keys)
        return counts[find_sorted_indices(repeated_keys, keys[is_run_start])][
            np.cumsum(is_run_start) - 1
        ]

    def to_table(passages: Passages) -> pa.Table:
        shard = passages.route % (SHARDS_PER_BLOCK * num_blocks)
        columns = [
            doc_ids[passages.text],
            passages.start,
            passages.end,
            shard,
            passages.content,
        ]
        return pa.table(columns, schema=_PASSAGE_SCHEMA)

    deduplicator = _PassageDeduplicator(method.within_document)
    duplicate_spans = list(
        deduplicator.sift(
            map(
                to_table,
                method.passages(_get_searchable_texts(block), lookup_frequency),
            )
        )
    )
    candidates = pa.concat_tables(
        [deduplicator.passages, *duplicate_spans], promote_options="default"
    )
    return candidates.set_column(
        len(_SPAN_SCHEMA), "shard", candidates["shard"].fill_null(block["block"][0])
    )


def _find_shard_duplicates(
    batches: Iterator[pa.RecordBatch], method: DedupMethod
) -> Iterator[pa.Table]:
    deduplicator = _PassageDeduplicator(method.within_document)
    yield from deduplicator.sift(
        pa.table(batch).cast(_PASSAGE_SCHEMA) for batch in batches
    )
    remaining = deduplicator.passages
    doc_ids = remaining["doc_id"].to_numpy()
    passage_starts = remaining["start"].to_numpy()
    if not len(remaining):
        return
    passage_indices, start, end = method.repeats(
        TextBuffer(remaining["bytes"]), doc_ids
    )
    spans = [
        doc_ids[passage_indices],
        passage_starts[passage_indices] + start,
        passage_starts[passage_indices] + end,
    ]
    yield pa.table(spans, schema=_SPAN_SCHEMA)


def _block_id_column(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).alias("block")


def _assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a ``block`` id and a ``copy`` duplicate flag, and the block count."""
    spark = texts.sparkSession
    scratch = Scratch(spark, "copies")
    metadata_exprs = (
        f"ifnull(length(text), 0) + {ROW_OVERHEAD_BYTES} AS size",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = scratch.store(texts.selectExpr("doc_id", *metadata_exprs))
    total_bytes = digests.agg(F.sum("size")).first()[0] or 0
    num_blocks = max(spark.sparkContext.defaultParallelism, total_bytes // block_bytes)

    canonical_docs = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    duplicates_by_block = digests.join(canonical_docs, "doc_id", "left_anti").groupBy(
        _block_id_column(num_blocks)
    )
    duplicate_ids = scratch.store(
        duplicates_by_block.agg(F.collect_list("doc_id").alias("copy"))
    )
    partitioned = texts.select("*", _block_id_column(num_blocks)).repartition("block")
    is_duplicate = F.expr("array_contains(copy, doc_id) IS TRUE")
    return (
        partitioned.join(duplicate_ids, "block", "left").withColumn(
            "copy", is_duplicate
        ),
        num_blocks,
    )


def remove_duplicate_spans(
    docs: DataFrame, method: DedupMethod, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate spans from ``text``, adding its original size and the ``removed`` spans."""
    ship_package(docs.sparkSession)
    added_schema = StructType.fromDDL(
        f"{method.size_column} long, removed array<struct<start: long, end: long>>"
    )
    unique_docs = deduplicate_by_id(docs).drop(*added_schema.names)
    added_fields = to_arrow_schema(added_schema)
    names = [name.lower() for name in unique_docs.columns]
    internal_names = [
        name if name in ("doc_id", "text") else f"c{n}" for n, name in enumerate(names)
    ]
    casts = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": F.col("text").cast("binary"),
    }
    texts = unique_docs.toDF(*internal_names).withColumns(casts)
    partitioned, num_blocks = _assign_blocks(texts, block_bytes)
    blocks = partitioned.groupBy("block")

    # Sort each block so that a retried task sends every row to the same partition as before.
    def count_anchors(block: pa.Table) -> pa.Table:
        return _count_block_anchors(block.sort_by("doc_id"), method, num_blocks)

    def aggregate_counts(anchor_counts: pa.Table) -> pa.Table:
        return _find_repeated_anchors(anchor_counts, method.hot_count)

    def emit_candidates(block: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        return _emit_candidate_passages(
            block.sort_by("doc_id"), repeated_anchors, method, num_blocks
        )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _find_shard_duplicates(batches, method):
            yield from spans.to_batches()

    def remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
        text_indices = pc.index_in(spans["doc_id"], block["doc_id"].combine_chunks())
        columns = text_indices, spans["start"], spans["end"], block["copy"]
        deduplicated_text, *added_columns = method.cut(
            TextBuffer(block["text"]), DedupResult(*map(np.asarray, columns))
        )
        result = block.select(internal_names).set_column(
            internal_names.index("text"), "text", deduplicated_text
        )
        for field, values in zip(added_fields, added_columns):
            result = result.append_column(field, pa.array(values, field.type))
        return result

    anchor_counts = blocks.applyInArrow(
        count_anchors, from_arrow_schema(_ANCHOR_COUNT_SCHEMA)
    )
    repeated_anchors = anchor_counts.groupBy("bucket").applyInArrow(
        aggregate_counts, anchor_counts.schema
    )
    candidates = blocks.cogroup(repeated_anchors.groupBy("block")).applyInArrow(
        emit_candidates, from_arrow_schema(_PASSAGE_SCHEMA)
    )
    duplicate_spans = candidates.groupBy("shard").applyInArrow(
        find_duplicates, from_arrow_schema(_SPAN_SCHEMA)
    )
    spans_by_block = duplicate_spans.select("*", _block_id_column(num_blocks)).groupBy(
        "block"
    )
    result = blocks.cogroup(spans_by_block).applyInArrow(
        remove_spans, StructType([*texts.schema, *added_schema])
    )
    return result.toDF(*unique_docs.columns, *added_schema.names)
