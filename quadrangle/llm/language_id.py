"""Language identification using one interpolated Kneser-Ney character model per language.

A text is assigned the language whose model gives it the lowest cross-entropy per character. Text is
normalised to lowercase letters and marks, with one space for anything else. Models are stored as
sorted arrays of n-gram hashes, so the distinct n-grams of many texts are looked up in one batch.

Models that are too large to broadcast are estimated in Spark and stay in a table. Each block of
texts then fetches the entries for its own n-grams with a join, which gives the same results.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrangle.llm.common.arrays import (
    factorize,
    hash_pairs,
    offsets_to_segment_ids,
    find_sorted_indices,
    segment_sums,
)
from quadrangle.llm.common.tasks import (
    split_batches,
    ship_package,
    sanitize_text,
    with_computed_columns,
)
from quadrangle.llm.common.text import (
    SPACE,
    CharacterBuffer,
    to_binary_column,
    character_class,
    flatten_bytes,
)
from quadrangle.operators.reshape import union_all
from quadrangle.sources.scratch import Scratch

UNDETERMINED = "und"
LETTERS, MODELLED = r"\p{L}", r"[\p{L}\p{M}]"
DISCOUNT = 0.75
# One in this many training texts is held out for calibration.
CALIBRATION_SHARE = 10
TEMPERATURES = 2.0 ** np.arange(8)
# In nats per character: the histogram bin width, and the margin above a language's usual range.
ENTROPY_STEP, ENTROPY_MARGIN = 0.01, 0.5
CHARACTER_BYTES = 4


def _extract_ngrams(text: CharacterBuffer, order: int) -> list[np.ndarray]:
    """Return n-grams as character columns lagged by 0, 1, ..., left-padding texts with spaces."""
    columns = [text.points]
    while len(columns) < order:
        shifted = np.append(np.uint32(SPACE), columns[-1])
        shifted[text.text_offsets] = SPACE
        columns.append(shifted[:-1])
    return columns


def _iter_prefix_hashes(
    columns: list[np.ndarray] | np.ndarray, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield the row hashes of each prefix of ``columns``, starting with the empty prefix."""
    keys = np.ones(n_rows, np.uint64)
    yield keys
    for column in columns:
        yield (keys := hash_pairs(keys, column))


def _factorize_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each row, and the distinct rows as the columns of a matrix."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = hash_pairs(keys, column)
    codes, first_indices = factorize(keys)
    return codes, np.stack([column[first_indices] for column in columns])


@dataclass(frozen=True)
class HashLookup:
    """A lookup table keyed by sorted hashes. The extra last value is the missing-key default."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> HashLookup:
        order = np.argsort(keys)
        return cls(keys[order], np.append(values[order], default))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[find_sorted_indices(self.keys, keys)]


# Per order from 1 up: each n-gram's discounted probability, and each history's backoff weight.
CharacterModel = list[tuple[HashLookup, HashLookup]]


def _fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate all orders from the highest-order counts. Lower orders use continuation counts."""
    tables = []
    for order in range(len(ngrams), 0, -1):
        *_, lower_order_keys, ngram_keys = _iter_prefix_hashes(
            ngrams[:order], len(counts)
        )
        *_, history_keys = _iter_prefix_hashes(ngrams[1:order], len(counts))
        history_ids, first_indices = factorize(history_keys)
        totals = np.bincount(history_ids, counts)
        discounted = HashLookup.of(
            ngram_keys, (counts - DISCOUNT) / totals[history_ids], 0.0
        )
        backoffs = HashLookup.of(
            history_keys[first_indices],
            DISCOUNT * np.bincount(history_ids) / totals,
            1.0,
        )
        tables.append((discounted, backoffs))
        lower_order_ids, first_indices = factorize(lower_order_keys)
        ngrams = ngrams[:, first_indices]
        counts = np.bincount(lower_order_ids)
    return tables[::-1]


@dataclass(frozen=True)
class LanguageModels:
    """In-memory models, with each language's cross-entropy rejection threshold in ``limits``."""

    order: int
    alphabet_size: int
    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    temperature: float = 1.0

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the conditional probability of each n-gram's last character."""
        _, *ngram_keys = _iter_prefix_hashes(ngrams, ngrams.shape[1])
        history_keys = list(_iter_prefix_hashes(ngrams[1:], ngrams.shape[1]))
        for model in self.models:
            probability = 1 / self.alphabet_size
            for (discounted, backoffs), ngram, history in zip(
                model, ngram_keys, history_keys
            ):
                probability = discounted[ngram] + backoffs[history] * probability
            yield probability

    def cross_entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return nats per character by text and language, and text lengths (0 if no letters)."""
        text = CharacterBuffer.of(column, MODELLED)
        ngram_ids, ngrams = _factorize_rows(_extract_ngrams(text, self.order))
        lengths = np.diff(text.text_offsets)
        surprisals = (
            -np.log(probability) for probability in self.probabilities(ngrams)
        )
        nats = [
            segment_sums(surprisal[ngram_ids], text.text_offsets)
            for surprisal in surprisals
        ]
        has_letter = (
            segment_sums(
                character_class(LETTERS)[ngrams[0]][ngram_ids], text.text_offsets
            )
            > 0
        )
        return (
            np.column_stack(nats) / np.maximum(lengths, 1)[:, None],
            lengths * has_letter,
        )


@dataclass(frozen=True)
class StoredLanguageModels:
    """Models of any size, with their lookup arrays stored as ``key``/``value`` rows in ``entries``.

    ``array`` indexes the arrays by language, then by order, with discounted probabilities before
    backoff weights.
    """

    order: int
    alphabet_size: int
    languages: list[str]
    entries: DataFrame
    limits: np.ndarray
    temperature: float = 1.0


FittedModels = LanguageModels | StoredLanguageModels


def _iter_lookup_keys(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct n-gram and history keys of all orders for each ``block`` of texts."""
    for batch in batches:
        block_codes, first_indices = factorize(batch["block"])
        for code, row in enumerate(first_indices):
            text = CharacterBuffer.of(
                batch["text"].filter(block_codes == code), MODELLED
            )
            _, ngrams = _factorize_rows(_extract_ngrams(text, order))
            keys = [
                *_iter_prefix_hashes(ngrams, ngrams.shape[1]),
                *_iter_prefix_hashes(ngrams[1:], ngrams.shape[1]),
            ]
            keys = pc.unique(np.concatenate(keys).view(np.int64))
            yield pa.record_batch(
                {"block": pa.repeat(batch["block"][row], len(keys)), "key": keys}
            )


def _models_from_entries(
    entries: pa.Table, n_languages: int, order: int
) -> list[CharacterModel]:
    entries = entries.sort_by("array")
    array_ids, keys, values = (
        entries[name].to_numpy() for name in ("array", "key", "value")
    )
    boundaries = np.searchsorted(array_ids, np.arange(1, 2 * order * n_languages))
    parts = list(
        zip(np.split(keys.view(np.uint64), boundaries), np.split(values, boundaries))
    )
    tables = [
        (HashLookup.of(*discounted, 0.0), HashLookup.of(*backoffs, 1.0))
        for discounted, backoffs in zip(parts[::2], parts[1::2])
    ]
    return [tables[start : start + order] for start in range(0, len(tables), order)]


def _compute_entropies_by_join(
    docs: DataFrame, models: StoredLanguageModels
) -> DataFrame:
    """Return the SHA-256 ``digest``, ``entropies`` and ``length`` of each distinct text."""
    template = LanguageModels(
        models.order, models.alphabet_size, models.languages, [], models.limits
    )

    def assign_block_id(column: pa.Array) -> list[list]:
        return [[uuid.uuid4().bytes] * len(column)]

    def score_block(texts: pa.Table, entries: pa.Table) -> pa.Table:
        block_models = replace(
            template,
            models=_models_from_entries(
                entries, len(template.languages), template.order
            ),
        )
        entropies, lengths = block_models.cross_entropies(
            texts["text"].combine_chunks()
        )
        columns = {
            "digest": texts["digest"],
            "entropies": list(entropies),
            "length": lengths,
        }
        return pa.table(columns)

    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "digest", F.sha2("text", 256)
    )
    with Scratch(docs.sparkSession, "blocks") as scratch:
        blocks = scratch.store(
            with_computed_columns(texts, "block binary", assign_block_id, "text")
        )
        lookup_keys = blocks.mapInArrow(
            partial(_iter_lookup_keys, models.order), "block binary, key long"
        )
        block_entries = lookup_keys.join(models.entries, "key")
        cogrouped = blocks.groupBy("block").cogroup(block_entries.groupBy("block"))
        scored = cogrouped.applyInArrow(
            score_block, "digest string, entropies array<double>, length long"
        )
        return Scratch(docs.sparkSession, "entropies").store(
            scored.dropDuplicates(["digest"])
        )


def _with_entropy_results(
    docs: DataFrame,
    models: FittedModels,
    schema: str,
    compute: Callable[..., Sequence],
    *input_cols: str,
) -> DataFrame:
    """Add the columns returned by ``compute(entropies, lengths, *inputs)`` for each ``text``."""
    if isinstance(models, LanguageModels):
        broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

        def compute_from_texts(column: pa.Array, *inputs: pa.Array) -> Sequence:
            return compute(*broadcast_models.value.cross_entropies(column), *inputs)

        return with_computed_columns(
            docs, schema, compute_from_texts, sanitize_text(), *input_cols
        )

    def compute_from_entropies(
        entropies: pa.Array, lengths: pa.Array, *inputs: pa.Array
    ) -> Sequence:
        entropy_matrix = entropies.flatten().to_numpy().reshape(len(lengths), -1)
        return compute(entropy_matrix, lengths.to_numpy(), *inputs)

    digest_col, *metric_cols = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "entropies", "length")
    )
    metrics = _compute_entropies_by_join(docs, models).toDF(digest_col, *metric_cols)
    joined = docs.withColumn(digest_col, F.sha2(sanitize_text(), 256)).join(
        metrics, digest_col, "left"
    )
    return with_computed_columns(
        joined, schema, compute_from_entropies, *metric_cols, *input_cols
    ).drop(digest_col, *metric_cols)


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    logits = (
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        / temperature
    )
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language: ``n`` over all texts, ``n_early`` excluding calibration texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text = CharacterBuffer.of(batch["text"], MODELLED)
            language_ids, first_indices = factorize(batch["lang"])
            row_ids = offsets_to_segment_ids(text.text_offsets)
            ngram_ids, distinct = _factorize_rows(
                [language_ids.astype(np.uint32)[row_ids], *_extract_ngrams(text, order)]
            )
            is_train = ~batch["calibrates"].to_numpy(zero_copy_only=False)
            offsets = order * np.arange(distinct.shape[1] + 1)
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(first_indices[distinct[0]]),
                    "gram": to_binary_column(distinct[1:].T.flatten(), offsets),
                    "n": np.bincount(ngram_ids),
                    "n_early": np.bincount(ngram_ids, is_train[row_ids]).astype(
                        np.int64
                    ),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, gram binary, n long, n_early long"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_early"))
    )


def _estimate_models(counts: pa.Table, column: str, order: int) -> LanguageModels:
    ngrams = flatten_bytes(counts["gram"])[0].view(np.uint32).reshape(-1, order).T
    languages = sorted(counts["lang"].unique().to_pylist())
    n = counts[column].to_numpy()
    masks = (
        pc.equal(counts["lang"], language).to_numpy() & (n > 0)
        for language in languages
    )
    models = [_fit_kneser_ney(ngrams[:, mask], n[mask]) for mask in masks]
    alphabet_size = len(np.unique(ngrams[0])) + 1
    uniform_entropies = np.full(len(languages), np.log(alphabet_size))
    return LanguageModels(order, alphabet_size, languages, models, uniform_entropies)


def _hash_ngrams(length: int, column: pa.Array) -> list[np.ndarray]:
    ngrams = flatten_bytes(column)[0].view(np.uint32).reshape(len(column), length).T
    *_, keys = _iter_prefix_hashes(ngrams, len(column))
    return [keys.view(np.int64)]


def _estimate_stored_models(
    ngrams: DataFrame, column: str, order: int, scratch: Scratch
) -> StoredLanguageModels:
    """Estimate the same models as ``_estimate_models``, but in Spark.

    Each history's window partition has at most one row per character.
    """
    last_character = F.substring("gram", 1, CHARACTER_BYTES)
    labels, n_characters = ngrams.agg(
        F.collect_set("lang"), F.count_distinct(last_character)
    ).first()
    languages = sorted(labels)
    alphabet_size = n_characters + 1
    language_id = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("lang")
    counts = ngrams.select(language_id, "gram", F.col(column).alias("n")).filter(
        "n > 0"
    )
    discounted_prob = (F.col("n") - DISCOUNT) / F.sum("n").over(
        Window.partitionBy("lang", "history")
    )
    backoff = DISCOUNT * F.count("*") / F.sum("n")
    parts = []
    for length in range(order, 0, -1):
        history_bytes = CHARACTER_BYTES * (length - 1)
        rows = counts.withColumn(
            "history", F.substring("gram", CHARACTER_BYTES + 1, history_bytes)
        )
        discounted = rows.withColumn("value", discounted_prob)
        backoffs = rows.groupBy("lang", F.col("history").alias("gram")).agg(
            backoff.alias("value")
        )
        for offset, values in enumerate([discounted, backoffs]):
            keyed = with_computed_columns(
                values, "key long", partial(_hash_ngrams, length - offset), "gram"
            )
            array_id = 2 * (order * F.col("lang") + length - 1) + offset
            parts.append(
                keyed.select(array_id.cast("int").alias("array"), "key", "value")
            )
        lower_order_ngram = F.substring("gram", 1, history_bytes).alias("gram")
        counts = counts.groupBy("lang", lower_order_ngram).agg(F.count("*").alias("n"))
    entries = scratch.store(union_all(parts))
    uniform_entropies = np.full(len(languages), np.log(alphabet_size))
    return StoredLanguageModels(
        order, alphabet_size, languages, entries, uniform_entropies
    )


def _calibrate(texts: DataFrame, models: FittedModels, rejection_rate: float) -> dict:
    """Return the temperature with the lowest log loss and per-language cross-entropy thresholds."""
    languages = models.languages

    def compute_metrics(
        entropies: np.ndarray, lengths: np.ndarray, labels: pa.Array
    ) -> list[np.ndarray]:
        label_indices = (
            np.arange(len(labels)),
            pc.index_in(labels, pa.array(languages)).to_numpy(),
        )
        losses = [
            -_log_posteriors(entropies, lengths, t)[label_indices] for t in TEMPERATURES
        ]
        return [lengths, np.ceil(entropies[label_indices] / ENTROPY_STEP), *losses]

    loss_cols = [f"loss_{n}" for n in range(len(TEMPERATURES))]
    schema = ", ".join(
        ["length long", *(f"{name} double" for name in ["bin", *loss_cols])]
    )
    supported_texts = texts.filter(F.col("lang").isin(models.languages))
    metrics = _with_entropy_results(
        supported_texts, models, schema, compute_metrics, "lang"
    ).filter("length > 0")
    aggregations = F.count("*").alias("n"), *(
        F.sum(name).alias(name) for name in loss_cols
    )
    histogram = (
        metrics.groupBy("lang", "bin").agg(*aggregations).toArrow().sort_by("bin")
    )

    thresholds = models.limits.copy()
    for language_id, language in enumerate(models.languages):
        if len(language_bins := histogram.filter(pc.field("lang") == language)):
            cumulative = np.cumsum(language_bins["n"].to_numpy())
            quantile_index = np.searchsorted(
                cumulative, (1 - rejection_rate) * cumulative[-1]
            )
            thresholds[language_id] = (
                language_bins["bin"].to_numpy()[quantile_index] * ENTROPY_STEP
                + ENTROPY_MARGIN
            )
    total_loss = np.round([histogram[name].to_numpy().sum() for name in loss_cols], 3)
    return {"limits": thresholds, "temperature": TEMPERATURES[total_loss.argmin()]}


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    max_broadcast_ngrams: int = 1_000_000,
    rejection_rate: float = 0.005,
) -> FittedModels:
    """Fit a model for each non-null ``lang`` on every ``text`` with that label.

    No n-grams are pruned. If all languages together have more than ``max_broadcast_ngrams``, the
    models stay in the shared scratch folder, which slows inference but gives the same results.

    A tenth of the texts is first held out to calibrate models fitted on the rest, such that at most
    ``rejection_rate`` of a language's texts exceed its cross-entropy threshold. A language is
    skipped if all its texts are null or have no letters. Rows are not deduplicated.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    texts = texts.withColumn("calibrates", F.xxhash64("text") % CALIBRATION_SHARE == 0)
    with Scratch(docs.sparkSession, "languages") as scratch:
        ngrams = scratch.store(_count_ngrams(texts, order))
        if ngrams.count() <= max_broadcast_ngrams:
            counts = ngrams.toArrow()
            final_models, calibration_models = (
                _estimate_models(counts, column, order) for column in ("n", "n_early")
            )
        else:
            final_models = _estimate_stored_models(
                ngrams, "n", order, Scratch(docs.sparkSession, "models")
            )
            calibration_models = _estimate_stored_models(
                ngrams, "n_early", order, scratch
            )
        if not final_models.languages:
            return final_models
        return replace(
            final_models,
            **_calibrate(
                texts.filter("calibrates"), calibration_models, rejection_rate
            ),
        )


def identify_languages(
    docs: DataFrame, models: FittedModels, min_score: float = 0.5
) -> DataFrame:
    """Add each ``text``'s ``closest`` language, its ``cross_entropy`` and a ``score`` from 0 to 1.

    ``language`` equals ``closest``, or ``und`` if the text is rejected: its cross-entropy exceeds
    that language's threshold, or its score, the calibrated posterior, is below ``min_score``. Ties
    go to the language that sorts first.

    If a text is null or has no letters, or no language was fitted, both are ``und``, with score 0
    and a null cross-entropy. Rows are classified independently, regardless of id. Other columns
    pass through.
    """
    labels = np.array([*models.languages, UNDETERMINED], object)
    thresholds = models.limits
    temperature = models.temperature

    def mark_undetermined(column: pa.Array) -> list:
        undetermined = [UNDETERMINED] * len(column)
        return [undetermined, undetermined, [None] * len(column), np.zeros(len(column))]

    def classify(entropies: np.ndarray, lengths: np.ndarray) -> list:
        closest = np.where(lengths > 0, entropies.argmin(axis=1), -1)
        min_entropy = entropies.min(axis=1)
        score = np.exp(_log_posteriors(entropies, lengths, temperature).max(axis=1))
        predicted = np.where(
            (min_entropy <= thresholds[closest]) & (score >= min_score), closest, -1
        )
        min_entropy = pa.array(min_entropy, mask=lengths == 0)
        return [labels[predicted], labels[closest], min_entropy, score * (lengths > 0)]

    schema = "language string, closest string, cross_entropy double, score double"
    if not models.languages:
        return with_computed_columns(docs, schema, mark_undetermined, sanitize_text())
    return _with_entropy_results(docs, models, schema, classify)
