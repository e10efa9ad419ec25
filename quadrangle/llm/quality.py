"""Quality filtering with heuristic rules and a score for similarity to a trusted corpus.

Unigrams and bigrams of words and of word suffixes are hashed into buckets. Suffixes capture case
and punctuation even for rare words. The trusted and raw corpora each define a multinomial over the
buckets, and a document's score is its mean log-likelihood ratio between the two (Xie, Santurkar,
Ma and Liang, 2023). A fixed threshold replaces the paper's random resampling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.arrays import (
    factorize,
    span_coverage_mask,
    hash_pairs,
    offsets_to_segment_ids,
    segment_sums,
)
from quadrangle.llm.common.tasks import (
    split_batches,
    ship_package,
    sanitize_text,
    with_computed_columns,
)
from quadrangle.llm.common.text import (
    NEWLINE,
    TextBuffer,
    WordBuffer,
    is_character_start,
)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SUFFIX_BYTES = 2

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _hash_features(
    words: WordBuffer, word_hashes: np.ndarray, buckets: int
) -> list[np.ndarray]:
    """Return the unigram and bigram bucket indices for each word and for its suffix.

    All bigrams of two identical tokens share a bucket, so repetition is detected even in rare words.
    """
    sizes = np.minimum(np.diff(words.starts) - 1, SUFFIX_BYTES)
    suffix_hashes, features = (
        hash_pairs(sizes, words.lane(words.starts[1:] - 1 - sizes, sizes)),
        [],
    )
    for unigrams in (word_hashes, suffix_hashes):
        previous = np.append(np.uint64(0), unigrams)
        previous[words.offsets] = 0
        features += [
            unigrams,
            hash_pairs(previous[:-1], unigrams) * (previous[:-1] != unigrams),
        ]
    return [
        ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)
        for hashes in features
    ]


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in split_batches(batches):
            words = WordBuffer(TextBuffer(batch["text"]))
            for bucket_ids in _hash_features(words, words.names(), buckets):
                np.add.at(counts, bucket_ids, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def log_ratios(trusted: np.ndarray, raw: np.ndarray, prior_count: float) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each bucket.

    The trusted multinomial is estimated by scaling the raw one by each bucket's ratio of observed
    to expected trusted count. Both counts are smoothed by adding ``prior_count`` and the mean
    bucket count, so a document is not penalized for rare phrases in itself or in its duplicates.
    """
    if not trusted.any() or not raw.any():
        return np.zeros(len(raw))
    raw_probability = raw / raw.sum()
    prior = prior_count + trusted.mean()
    scale = (trusted + prior) / (trusted.sum() * raw_probability + prior)
    return np.log(scale / (scale @ raw_probability))


def _factorize_spans_per_text(
    content: pa.Array, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize spans so that identical spans within the same text share a code."""
    return factorize(factorize(content)[0] * (text_idx.max(initial=0) + 1) + text_idx)


def _count_duplicate_lines(texts: TextBuffer, words: WordBuffer) -> np.ndarray:
    ends = np.flatnonzero(texts.data == NEWLINE)
    starts = np.append(0, ends + 1)
    non_blank = np.flatnonzero(np.diff(np.searchsorted(words.sources, starts)))
    line_offsets = np.searchsorted(starts[non_blank], texts.offsets)
    text_idx = offsets_to_segment_ids(line_offsets)
    _, first_idx = _factorize_spans_per_text(
        texts.spans(starts[non_blank], ends[non_blank]), text_idx
    )
    return np.diff(line_offsets) - np.bincount(
        text_idx[first_idx], minlength=len(line_offsets) - 1
    )


def _count_repeated_words(words: WordBuffer, word_hashes: np.ndarray) -> np.ndarray:
    starts, text_idx = words.windows(REPEAT_WINDOW)
    prefix_sums = np.cumsum(np.append(np.uint64(0), word_hashes))
    # Identical windows have equal sums of word hashes, so only those need an exact comparison.
    hash_codes, _ = factorize(
        hash_pairs(text_idx, prefix_sums[starts + REPEAT_WINDOW] - prefix_sums[starts])
    )
    candidates = np.flatnonzero(np.bincount(hash_codes)[hash_codes] > 1)
    starts, ends = starts[candidates], starts[candidates] + REPEAT_WINDOW
    content = words.spans(words.starts[starts], words.starts[ends])
    window_codes, _ = _factorize_spans_per_text(content, text_idx[candidates])
    is_repeated = np.bincount(window_codes)[window_codes] > 1
    return segment_sums(
        span_coverage_mask(len(word_hashes), starts[is_repeated], ends[is_repeated]),
        words.offsets,
    )


def _compute_metrics(column: pa.Array, weights: np.ndarray) -> list[np.ndarray]:
    texts = TextBuffer(column)
    words = WordBuffer(texts)
    word_hashes = words.names()
    n_words = np.diff(words.offsets)
    ratios = np.mean(
        [weights[idx] for idx in _hash_features(words, word_hashes, len(weights))],
        axis=0,
    )
    is_symbol = np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
    return [
        n_words,
        segment_sums(is_character_start(words.data), words.starts[words.offsets])
        - n_words,
        segment_sums(is_symbol, texts.offsets),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(words, word_hashes),
        segment_sums(ratios, words.offsets) / np.maximum(n_words, 1),
    ]


def evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = -0.35,
    buckets: int = 2**18,
    prior_count: float = 4.0,
) -> DataFrame:
    """Score each ``text`` in the raw corpus ``docs`` against the ``trusted`` corpus.

    Adds these columns:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of characters from ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in eight-word windows that occur more than once in the text.
    - ``log_ratio``: mean log-likelihood ratio, in nats per n-gram.
    - ``base_failed``: true if the text has under 20 words or over 30 percent repeated words.
    - ``kept``: true if the base rules pass and the ratio is at least ``min_log_ratio``.

    A document typical of the raw corpus scores near zero, so the default threshold only drops
    outliers, while a positive one selects documents that resemble the trusted corpus. Only
    ``buckets`` weights are broadcast, and no text is shuffled.

    Null or empty texts get zero for every metric and fail. If ``trusted`` has no words, every ratio
    is zero. Rows are counted and scored individually regardless of id. Other columns pass through.
    """
    ratios = log_ratios(
        count_ngrams(trusted, buckets), count_ngrams(docs, buckets), prior_count
    )
    weights = docs.sparkSession.sparkContext.broadcast(ratios)
    metrics = with_computed_columns(
        docs.drop("base_failed", "kept"),
        f"{_METRICS_SCHEMA}, log_ratio double",
        lambda column: _compute_metrics(column, weights.value),
        sanitize_text(),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    passes_filter = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_filter})
