"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

A text is scored on its per-token log-likelihood ratio. Both models are derived from the same
discounted bigram and continuation counts. An n-gram's count follows its observed class split only
to the extent that its document frequencies show it to be toxic. All other n-grams, especially rare
ones, back off to the shared count so that they add no noise to the ratio.

Words are split into tokens of at most five characters, so inflected forms can share a stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.common.arrays import (
    factorize,
    hash_pairs,
    offsets_to_segment_ids,
    find_sorted_indices,
    concat_ranges,
    segment_sums,
)
from quadrangle.llm.common.rows import sample_ids
from quadrangle.llm.common.tasks import (
    split_batches,
    sanitize_text,
    with_computed_columns,
)
from quadrangle.llm.common.text import CharacterBuffer
from quadrangle.sources.scratch import Scratch

WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
TOKEN_CHARACTERS = 5
DISCOUNT = 0.75
# Minimum toxicity odds ratio for an n-gram to get class-specific counts.
MIN_ODDS_RATIO = 4.0
# Prior on the number of toxic n-grams.
PRIOR_TOXIC_EXPRESSIONS = 10
# Pseudo-count of neutral tokens added to the text length when normalising log-likelihoods.
NEUTRAL_TOKENS = 20
_START_TOKEN_HASH = np.uint64(0)


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, the preceding-token hashes and each text's token offsets."""
    buffer = CharacterBuffer.of(column, WORD_CHARACTERS)
    tokens_per_word = (
        np.diff(buffer.run_offsets) + TOKEN_CHARACTERS - 2
    ) // TOKEN_CHARACTERS
    index_in_word = concat_ranges(0, tokens_per_word)
    word_ends = np.repeat(buffer.run_offsets[1:] - 1, tokens_per_word)
    starts = (
        np.repeat(buffer.run_offsets[:-1], tokens_per_word)
        + TOKEN_CHARACTERS * index_in_word
    )
    tokens = 1 + (index_in_word > 0)
    for char_offset in range(TOKEN_CHARACTERS):
        tokens = hash_pairs(
            tokens, buffer.points[np.minimum(starts + char_offset, word_ends)]
        )
    offsets = np.searchsorted(starts, buffer.text_offsets)
    prev_tokens = np.append(_START_TOKEN_HASH, tokens)
    prev_tokens[offsets] = _START_TOKEN_HASH
    return tokens, prev_tokens[:-1], offsets


def _compute_minhashes(column: pa.Array) -> list[np.ndarray]:
    """Compute a MinHash of each text's token trigrams, which near-duplicates tend to share."""
    tokens, prev_tokens, offsets = _hash_tokens(column)
    prev2_tokens = np.append(_START_TOKEN_HASH, prev_tokens)
    prev2_tokens[offsets] = _START_TOKEN_HASH
    minhashes = np.full(len(column), np.iinfo(np.uint64).max)
    np.minimum.at(
        minhashes,
        offsets_to_segment_ids(offsets),
        hash_pairs(hash_pairs(prev2_tokens[:-1], prev_tokens), tokens),
    )
    return [minhashes.view(np.int64)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences, documents and toxic documents per bigram and unigram (null history)."""
    for batch in split_batches(batches):
        tokens, prev_tokens, offsets = _hash_tokens(batch["text"])
        doc_idx = offsets_to_segment_ids(offsets)
        labels = batch["toxic"].to_numpy()
        for keys, is_bigram in (
            (tokens, False),
            (hash_pairs(prev_tokens, tokens), True),
        ):
            ngram_ids, first_idx = factorize(keys)
            _, first_in_doc = factorize(ngram_ids * len(batch) + doc_idx)
            history = prev_tokens[first_idx].view(np.int64)
            yield pa.record_batch(
                {
                    "history": (
                        history if is_bigram else pa.nulls(len(first_idx), pa.int64())
                    ),
                    "token": tokens[first_idx].view(np.int64),
                    "n": np.bincount(ngram_ids),
                    "docs": np.bincount(ngram_ids[first_in_doc]),
                    "toxic_docs": np.bincount(
                        ngram_ids[first_in_doc], labels[doc_idx[first_in_doc]]
                    ).astype(np.int64),
                }
            )


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic (row 0) and toxic (row 1) models. Each table's last column is for unknown keys.

    ``P(token | history) = bigram_terms[bigram] + backoffs[history] * unigrams[token]``.
    """

    token_keys: np.ndarray
    unigrams: np.ndarray
    backoffs: np.ndarray
    bigram_keys: np.ndarray
    bigram_terms: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0

    def log_likelihoods(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's length-normalised non-toxic and toxic log-likelihoods."""
        tokens, prev_tokens, offsets = _hash_tokens(column)
        keys = hash_pairs(prev_tokens, tokens)
        ngram_ids, first_idx = factorize(keys)
        token_idx, history_idx = (
            find_sorted_indices(self.token_keys, hashes[first_idx])
            for hashes in (tokens, prev_tokens)
        )
        bigram_idx = find_sorted_indices(self.bigram_keys, keys[first_idx])
        return [
            segment_sums(
                np.log(terms[bigram_idx] + backoffs[history_idx] * unigrams[token_idx])[
                    ngram_ids
                ],
                offsets,
            )
            / (np.diff(offsets) + NEUTRAL_TOKENS)
            for terms, backoffs, unigrams in zip(
                self.bigram_terms, self.backoffs, self.unigrams
            )
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _class_factors(
    doc_counts: np.ndarray, toxic_doc_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute per-class scale factors for each n-gram's shared count (1 unless it is toxic).

    The observed factors are weighted by the posterior probability that the n-gram is toxic, which
    combines the likelihood ratio of its document counts with low prior odds of being toxic.
    """
    observed = np.stack([doc_counts - toxic_doc_counts, toxic_doc_counts])
    class_priors = np.array([[1 - base_rate], [base_rate]])
    log_likelihood_ratio = (
        observed * np.log(np.maximum(observed, 1) / (doc_counts * class_priors))
    ).sum(axis=0)
    factors = (observed + class_priors) / ((doc_counts + 1) * class_priors)
    posterior = _sigmoid(
        log_likelihood_ratio
        - np.log1p(np.count_nonzero(doc_counts > 2) / PRIOR_TOXIC_EXPRESSIONS)
    )
    return factors ** (posterior * (factors[1] >= MIN_ODDS_RATIO * factors[0]))


def _columns(table: pa.Table, keys: np.ndarray) -> dict[str, np.ndarray]:
    order = np.argsort(keys)
    columns = {name: table[name].to_numpy()[order] for name in table.schema.names}
    return {"key": keys[order], **columns}


def _estimate_model(token_counts: pa.Table, bigram_counts: pa.Table) -> ToxicityModel:
    tokens = _columns(token_counts, token_counts["token"].to_numpy().view(np.uint64))
    pair = (bigram_counts[name].to_numpy() for name in ("history", "token"))
    bigrams = _columns(bigram_counts, hash_pairs(*pair))
    history_idx, token_idx = (
        find_sorted_indices(tokens["key"], bigrams[name].view(np.uint64))
        for name in ("history", "token")
    )
    base_rate = (tokens["toxic_docs"].sum() + 1) / (tokens["docs"].sum() + 2)

    token_factors = _class_factors(tokens["docs"], tokens["toxic_docs"], base_rate)
    token_factors = np.append(token_factors, [[1], [1]], axis=1)
    unknown_mass = DISCOUNT * len(tokens["key"]) + 1
    unigrams = np.append(tokens["histories"] - DISCOUNT, unknown_mass) * token_factors
    unigrams /= unigrams.sum(axis=1, keepdims=True)

    # Use a bigram's own factors only if neither of its tokens already accounts for its toxicity.
    both_neutral = token_factors[1, history_idx] * token_factors[1, token_idx] == 1
    bigram_factors = _class_factors(bigrams["docs"], bigrams["toxic_docs"], base_rate)
    discounted = (bigrams["n"] - DISCOUNT) * ((history_idx >= 0) & (token_idx >= 0))
    class_counts = discounted * np.where(
        both_neutral, bigram_factors, token_factors[:, token_idx]
    )

    def sum_by_history(counts: np.ndarray) -> np.ndarray:
        return np.bincount(history_idx % unigrams.shape[1], counts, unigrams.shape[1])

    backoff_mass = np.append(tokens["n"], 1) - sum_by_history(discounted)
    totals = backoff_mass + np.stack(
        [sum_by_history(counts) for counts in class_counts]
    )
    terms = np.append(class_counts / totals[:, history_idx], [[0], [0]], axis=1)
    return ToxicityModel(
        tokens["key"], unigrams, backoff_mass / totals, bigrams["key"], terms
    )


def _calibrate(log_ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the intercept and slope of a logistic fit on smoothed labels (Platt scaling)."""
    n_toxic = labels.sum()
    n_non_toxic = len(labels) - labels.sum()
    if not n_toxic:
        return -np.log(n_non_toxic + 2.0), 0.0
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features, weights = np.column_stack([np.ones(len(labels)), log_ratios]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        ).sum()

    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(weights)


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_docs_per_class: int
) -> DataFrame:
    """Sample labelled texts, deduplicated by MinHash so near-duplicates count once per class."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    non_toxic_ids, toxic_ids = (
        sample_ids(
            valid_labels.filter(f"toxic = {label}"), max_docs_per_class
        ).withColumn("toxic", F.lit(label))
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(non_toxic_ids.union(toxic_ids)), "doc_id"
    )
    texts = texts.select("toxic", sanitize_text().alias("text"))
    hashed_texts = with_computed_columns(
        texts, "sketch long", _compute_minhashes, "text"
    )
    return (
        hashed_texts.groupBy("toxic", "sketch")
        .agg(F.min("text").alias("text"))
        .drop("sketch")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_docs_per_class: int = 10_000
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_docs_per_class`` ids are sampled per class, which bounds the model size: it holds
    every token in the sample and every bigram found in at least two sampled documents. Null ids
    and labels are ignored, and an id with both labels is treated as toxic. If either class has no
    examples, every text gets the same score, which is below 0.5 unless all examples are toxic.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.store(_training_sample(docs, labels, max_docs_per_class))
        count_cols = "n", "docs", "toxic_docs"
        schema = "history long, token long, n long, docs long, toxic_docs long"
        grouped = sample.mapInArrow(_count, schema).groupBy("history", "token")
        ngram_counts = scratch.store(
            grouped.agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        unigram_aggs = (
            F.sum(F.when(F.isnull("history"), F.col(name))).alias(name)
            for name in count_cols
        )
        token_counts = ngram_counts.groupBy("token").agg(
            F.count("history").alias("histories"), *unigram_aggs
        )
        bigram_counts = ngram_counts.filter("history IS NOT NULL AND docs > 1")
        model = _estimate_model(token_counts.toArrow(), bigram_counts.toArrow())
        scored = score_toxicity(sample, model).select("log_ratio", "toxic").toArrow()
    scored = scored.sort_by([("log_ratio", "ascending"), ("toxic", "ascending")])
    intercept, slope = _calibrate(
        scored["log_ratio"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` (toxic minus non-toxic log-likelihood per token) and ``score`` (0 to 1).

    Text that is null or has no letters or digits gets a log ratio of zero and the matching score.
    Rows are scored independently, regardless of id, and other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(column: pa.Array) -> list[np.ndarray]:
        non_toxic, toxic = broadcast_model.value.log_likelihoods(column)
        log_ratio = toxic - non_toxic
        return [
            log_ratio,
            _sigmoid(
                broadcast_model.value.intercept
                + broadcast_model.value.slope * log_ratio
            ),
        ]

    return with_computed_columns(
        docs, "log_ratio double, score double", score_batch, sanitize_text()
    )
