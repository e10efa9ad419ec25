"""Queries that run the LLM data operators on a corpus directory with production settings.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
Large outputs, such as texts and token ids, are reported as sizes and SHA-256 digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm import bpe
from quadrangle.llm.common.rows import sample_ids
from quadrangle.llm.embedding_dedup import embedding_components
from quadrangle.llm.html_extraction import extract_main_text
from quadrangle.llm.language_id import fit_languages, identify_languages
from quadrangle.llm.mixing import SourceShare, plan_mix
from quadrangle.llm.quality import evaluate_quality
from quadrangle.llm.simhash_dedup import simhash_components
from quadrangle.llm.substring_dedup import remove_repeated_words
from quadrangle.llm.suffix_dedup import remove_repeated_bytes
from quadrangle.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from quadrangle.operators.sizing import spread
from quadrangle.sources.storage import StoragePath

TOXIC_SCORE = 0.5
MAX_TRUSTED_DOCS = 100_000
VOCABULARY = "byte_bpe_50k.tiktoken"
# Assigned to sources round-robin. High-weight sources ramp up during training, and low-weight
# sources are front-loaded.
CURRICULUM = SourceShare(5, (1, 2, 3)), SourceShare(2), SourceShare(1, (3, 2, 1))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few partitions to use all cores."""
    df = spark.read.parquet((StoragePath(spark, data_dir) / f"{name}.parquet").pattern)
    return spread(df, df.columns[0])


def is_held_out() -> Column:
    """Return a predicate matching the 20% of ids held out from training, plus null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus documents, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed ``tokens``, token count, and digests of the ids and decoded text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the local ``$TOKENIZER_DIR``.
    """
    vocab_dir = tokenizer_dir or f"file:{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    tokenizer = bpe.load_tokenizer(docs.sparkSession, f"{vocab_dir}/{VOCABULARY}")
    return bpe.round_trip(docs, tokenizer, packed=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "tokens",
    )


def _total_removed() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "log_ratio"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first use."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), CURRICULUM)
    ordered = plan.orderBy(F.asc_nulls_last(F.get("positions", 0)), "doc_id")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and its connected component."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and connected component at Hamming distance <= 4."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("tokens")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of any 100-byte substring and return per-document statistics."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, whole_characters=False).select(
        "doc_id",
        "n_bytes",
        _total_removed(),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document and return per-document statistics."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_words(docs, single_spaced=True).select(
        "doc_id", "n_words", _total_removed(), F.sha2("text", 256).alias("kept_sha256")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars, "path")


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_trusted_docs: int = MAX_TRUSTED_DOCS
) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter.

    The trusted corpus is up to ``max_trusted_docs`` documents labelled good and not held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted_ids = sample_ids(
        labels.filter(~is_held_out() & (F.col("quality") == 1)), max_trusted_docs
    )
    scored = evaluate_quality(
        docs, docs.join(F.broadcast(trusted_ids), "doc_id", "left_semi")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "log_ratio")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching language, with rejected and held-out flags."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out()))).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("closest").alias("lang_pred"),
        "score",
        "cross_entropy",
        (F.col("language") != F.col("closest")).alias("rejected"),
    )
