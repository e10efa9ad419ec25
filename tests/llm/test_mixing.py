from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from quadrangle.llm import queries
from quadrangle.llm.mixing import SourceShare, mix_sources, plan_mix, words_per_weight
from tests.llm import brute_force
from tests.llm.corpora import by_id, with_clashing_columns, table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(80, [50, 20, 10, 0]), (160, [60, 60, 40, 0]), (999, [60, 60, 100, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, expected):
    sources = [(5, 30), (2, 30), (1, 50), (0, 50)]
    sources_df = table(spark, "weight double, source_size long", sources)
    scale = words_per_weight(sources_df, budget / 160, max_repeats=2)
    assert [min(scale * weight, 2 * size) for weight, size in sources] == expected


def test_positions_follow_inverse_cdf_of_schedule(spark):
    # An increasing rate emits half its words by t = 1 / sqrt(2); a decreasing rate does so earlier.
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, "w " * 100, "late"), (2, "w " * 100, "early")]
    )
    plan_df = plan_mix(
        docs_df,
        {"late": SourceShare(1, (0, 1)), "early": SourceShare(1, (1, 0))},
        budget=1,
    )
    assert by_id(plan_df, "positions") == {
        1: pytest.approx([200 / 2**0.5]),
        2: pytest.approx([200 - 200 / 2**0.5]),
    }


def test_sequence_follows_curriculum_regardless_of_partitioning(spark):
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(n, "w " * 10, "abc"[n % 3]) for n in range(300)]
    )
    shares = {"a": SourceShare(2, (0, 0, 1)), "b": SourceShare(1, (1, 1, 1, 1))}
    sequence = mix_sources(
        with_clashing_columns(docs_df), shares, budget=0.75
    ).collect()
    assert Counter(row.source for row in sequence) == {"a": 150, "b": 75}
    assert {row.source for row in sequence[:37]} == {"b"}
    assert (
        len(
            {row.doc_id for row in [row for row in sequence if row.source == "a"][:100]}
        )
        == 100
    )
    assert [row.position for row in sequence] == pytest.approx(
        range(5, 2250, 10), abs=10
    )
    assert (
        mix_sources(
            with_clashing_columns(docs_df.repartition(5)), shares, budget=0.75
        ).collect()
        == sequence
    )


def test_plan_mix_handles_edge_case_rows(spark):
    rows = [
        (1, "a\tb\xa0c", None),
        (2, None, "é"),
        (3, " ", "Z"),
        (4, "x " * 500_000, "a"),
    ]
    docs_df = with_clashing_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, *rows, (None, "x", "b")])
    )
    plan_df = plan_mix(docs_df, queries.CURRICULUM)
    assert by_id(plan_df, "size", "source_size", "target", "taken") == {
        1: (2, 2, 4.0, 4),
        2: (0, 0, 0.0, 0),
        3: (0, 0, 0.0, 0),
        4: (500_000, 500_000, 749_999.0, 500_000),
    }


def test_plan_mix_handles_many_sources_without_broadcast(spark, no_broadcast):
    sources = [*(f"{n:04d}" for n in range(2999)), None]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "a b c d", source) for n, source in enumerate(sources)],
    )
    expected = [(8.0, 8), (20 / 3, 8), (10 / 3, 4)] * 1000
    actual = by_id(plan_mix(docs_df, queries.CURRICULUM), "target", "taken")
    assert np.allclose([actual[n] for n in range(3000)], expected)


def test_curriculum_query_respects_budget_and_weights_on_sample(
    spark, sample_dir, sample_corpus
):
    plan_pdf = queries.curriculum_mix(spark, sample_dir).toPandas()
    word_counts = {i: len(brute_force.words(text)) for i, text in sample_corpus.items()}
    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == word_counts
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    first_positions = [
        positions[0] for positions in plan_pdf.positions if len(positions)
    ]
    assert first_positions == sorted(first_positions)

    sources_pdf = plan_pdf.groupby("source").agg(
        target=("target", "max"),
        taken=("taken", "sum"),
        size=("size", "sum"),
        top=("size", "max"),
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * sum(word_counts.values()))
    assert ((sources_pdf.taken - sources_pdf.target).abs() <= sources_pdf.top / 2).all()
    weights = np.resize([5, 2, 1], len(sources_pdf))
    scale = (sources_pdf.target / weights).max()
    assert np.allclose(
        sources_pdf.target,
        np.minimum(scale * weights, 2 * sources_pdf["size"]),
        rtol=1e-9,
    )
