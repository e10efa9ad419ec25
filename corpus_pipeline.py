"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return exactly the ``documents`` columns, dropping any extra input columns. Empty
input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.llm import queries
from quadrangle.llm.common.rows import sort_by_file_order
from quadrangle.llm.mixing import mix_sources
from quadrangle.llm.simhash_dedup import drop_near_duplicates
from quadrangle.llm.suffix_dedup import remove_repeated_bytes
from quadrangle.llm.toxicity import score_toxicity
from quadrangle.session import session_builder
from quadrangle.sources.scratch import new_folder
from quadrangle.sources.storage import StoragePath

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a model trained on the corpus labels.

    Each row is scored on its text alone, with null treated as empty. Duplicate rows are preserved.
    """
    scored_df = score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("score") < queries.TOXIC_SCORE).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster.

    Null texts and texts with no words form one cluster. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and recompute ``n_chars``.

    Documents whose text is null or entirely removed are kept with empty text. Rows with a null id
    are dropped, and the rest are deduplicated by id.
    """
    deduped_df = remove_repeated_bytes(docs.select(DOCUMENT_COLUMNS), length=100)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix_in_training_order(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents according to the source mix and return them in training order.

    A document may be skipped or repeated. Null is treated as its own source. Texts with no words
    and rows with a null id are never sampled, and rows that share an id count as one document.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), queries.CURRICULUM).drop(
        "position"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and of the decoded text.

    Training order is preserved. Duplicate rows are each encoded, and null text produces no tokens.
    """
    return queries.tokenize(sort_by_file_order(docs.select("doc_id", "text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_in_training_order),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as Parquet.

    By default, results go to the shared scratch directory and each is deleted once the next is
    written. If ``output`` is set, all results are kept there, and a ``<stage>.json`` manifest
    records the table of each completed stage. An interrupted run then resumes from the first
    incomplete stage, so the corpus must not change between runs. Raises ``ValueError`` if
    ``output`` holds results for a different corpus directory.
    """
    run_dir = (
        StoragePath(spark, output)
        if output
        else new_folder(spark, "corpus-pipeline").claim()
    )
    corpus = StoragePath(spark, sf_dir).qualified
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        manifest_path = run_dir / f"{name}.json"
        if not manifest_path.exists():
            attempt_path = run_dir / f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(attempt_path.uri)
            manifest_path.write_json({"corpus": corpus, "table": attempt_path.name})
        manifest = manifest_path.read_json()
        if manifest["corpus"] != corpus:
            raise ValueError(
                f"{run_dir} holds the results for {manifest['corpus']}, not {corpus}"
            )
        if previous_path and not output:
            previous_path.remove_if_own()
        previous_path = run_dir / manifest["table"]
        docs = spark.read.parquet(previous_path.pattern)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where the results go; name it again to resume a run"
    )
    args = parser.parse_args(argv)
    encoded_df = run(
        session_builder("corpus-pipeline").getOrCreate(), args.corpus, args.output
    )
    row_count, token_count = encoded_df.selectExpr(
        "count(*)", "ifnull(sum(n_tokens), 0)"
    ).first()
    print(f"{token_count} tokens in {row_count} rows")


if __name__ == "__main__":
    main()
