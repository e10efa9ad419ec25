"""Tests for the document-to-token pipeline, using a synthetic corpus that exercises each stage."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from quadrangle.llm.common.rows import sort_by_file_order
from quadrangle.sources.scratch import Scratch
from tests.llm.corpora import with_clashing_columns, generate_text, sha256, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_IDS = [n for n in range(200) if n % 5]
COPY, NEAR_COPY, BORROWER, LONG, NULL, EMPTY = range(201, 207)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = Random(1)
    # "grobz" is a synthetic toxic term.
    corpus = {
        n: generate_text(rng, 150) + (" grobz" * 4 if n % 5 == 0 else "")
        for n in range(200)
    }
    corpus |= {
        COPY: corpus[1],
        NEAR_COPY: corpus[2].replace("b", "B"),
        BORROWER: f"<{corpus[3][:300]}>",
    }
    return corpus | {LONG: generate_text(rng, 200_000), NULL: None, EMPTY: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, None, [None, "a", "b"][n % 3], None) for n, text in texts.items()]
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [*rows, *rows[:9], (None, "no id", "xa", "a", 5)]
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df = table(
        spark, "doc_id long, toxic int", [(n, int(n % 5 == 0)) for n in range(150)]
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder) -> list[list]:
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table(spark, DOCUMENTS_SCHEMA, []).dtypes
        docs_df = Scratch(spark).store(
            stage(spark, with_clashing_columns(docs_df), folder)
        )
        stage_outputs.append(sort_by_file_order(docs_df).collect())
    return stage_outputs


def test_each_stage_is_applied_and_preserves_clean_documents(texts, results):
    non_toxic, deduplicated, trimmed, mixed, encoded = results
    assert {row.doc_id for row in non_toxic} == {
        *CLEAN_DOC_IDS,
        *range(COPY, EMPTY + 1),
        None,
    }
    assert sorted(row.doc_id for row in deduplicated) == [
        *CLEAN_DOC_IDS,
        BORROWER,
        LONG,
        NULL,
    ]
    expected = {n: texts[n] for n in [*CLEAN_DOC_IDS, LONG]} | {
        BORROWER: "<>",
        NULL: "",
    }
    assert {(row.doc_id, row.text, row.n_chars) for row in trimmed} == {
        (n, text, len(text)) for n, text in expected.items()
    }
    assert set(mixed) < set(trimmed) and set(Counter(mixed).values()) == {1, 2}
    assert [(row.doc_id, row.decoded_sha256) for row in encoded] == [
        (row.doc_id, sha256(row.text)) for row in mixed
    ]


def test_end_to_end_run_matches_stage_by_stage_output(spark, folder, results):
    assert Counter(corpus_pipeline.run(spark, folder).collect()) == Counter(results[-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert stage(spark, table(spark, DOCUMENTS_SCHEMA, []), folder).collect() == []


@pytest.fixture
def use_stages(monkeypatch):
    """Return a helper that installs stub stages setting ``n_tokens`` and records which ones run."""

    def patch_stages(**expressions: str) -> list[str]:
        executed = []

        def make_stage(name: str):
            def run_stage(spark, docs_df, folder):
                executed.append(name)
                return docs_df.filter("doc_id IN (20, 21)").selectExpr(
                    "doc_id", f"{expressions[name]} AS n_tokens"
                )

            return name, run_stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stage(name) for name in expressions]
        )
        return executed

    return patch_stages


def test_failed_run_resumes_from_incomplete_stage(spark, folder, tmp_path, use_stages):
    use_stages(
        first="doc_id",
        second="n_tokens + int(raise_error('stopped'))",
        third="n_tokens",
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    executed = use_stages(first="doc_id", second="n_tokens + 1", third="2 * n_tokens")
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, folder, str(tmp_path))
        assert sorted(result_df.collect()) == [(20, 42), (21, 44)] and executed == [
            "second",
            "third",
        ]
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 3


def test_rejects_output_dir_from_different_corpus(
    spark, folder, sample_dir, tmp_path, use_stages, capsys
):
    use_stages(only="doc_id")
    corpus_pipeline.main([folder, str(tmp_path)])
    assert capsys.readouterr().out == "41 tokens in 2 rows\n"
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))


def test_intermediate_outputs_are_removed_from_shared_dir(spark, folder, use_stages):
    use_stages(first="doc_id", second="n_tokens + 1", third="2 * n_tokens")
    result_df = corpus_pipeline.run(spark, folder)
    final_dir = Path(urlparse(result_df.inputFiles()[0]).path).parent
    assert [path for path in final_dir.parent.iterdir() if path.is_dir()] == [final_dir]
    assert sorted(result_df.collect()) == [(20, 42), (21, 44)]
