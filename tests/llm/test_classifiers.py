"""Tests for the toxicity, quality and language classifiers, evaluated on held-out text."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from quadrangle.llm import language_id, queries
from quadrangle.llm.common.arrays import hash_pairs, find_sorted_indices
from quadrangle.llm.language_id import LanguageModels, fit_languages, identify_languages
from quadrangle.llm.quality import evaluate_quality, log_ratios
from quadrangle.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.corpora import (
    by_id,
    with_clashing_columns,
    documents,
    generate_text,
    generate_repetitive_corpus,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LANGUAGES = {"xa": "ba ke lo mi nu", "xb": "sch ö ung ter wa", "xc": "ми ра то ска ен"}


def insulting(random: Random, n_words: int) -> str:
    """Generate text with synthetic insults: variants of one stem and a bigram of benign words."""
    insults = [f"grobz{generate_text(random, 1)}", "dull wug"]
    return " ".join(
        f"{generate_text(random, 30)} {random.choice(insults)}"
        for _ in range(n_words // 30)
    )


def harmless(random: Random, n_words: int) -> str:
    return f"wug {generate_text(random, n_words // 2)} dull {generate_text(random, n_words // 2)}"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    random = Random(1)
    rows = [(n, (harmless if n % 6 else insulting)(random, 120)) for n in range(600)]
    labels = [*((n, int(n % 6 == 0)) for n in range(602)), (0, 0), (5, None), (None, 1)]
    docs_df = documents(spark, [*rows, *rows[:9], (600, None), (601, ""), (None, "x")])
    return fit_toxicity(
        with_clashing_columns(docs_df), table(spark, LABELS_SCHEMA, labels)
    )


def test_toxicity_probabilities_sum_to_one_for_both_classes(toxicity_model):
    keys = np.append(toxicity_model.token_keys, np.uint64(1))
    for context_index in range(0, len(keys), 37):
        bigram_keys = hash_pairs(np.full_like(keys, keys[context_index]), keys)
        bigram_terms = toxicity_model.bigram_terms[
            :, find_sorted_indices(toxicity_model.bigram_keys, bigram_keys)
        ]
        probabilities = (
            bigram_terms
            + toxicity_model.backoffs[:, [context_index]] * toxicity_model.unigrams
        )
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_detects_unseen_stem_variants_and_toxic_bigrams(spark, toxicity_model):
    random = Random(2)
    toxic = [
        *(insulting(random, 120) for _ in range(30)),
        "GROBZIEST!",
        "Dull wug, dull wug.",
    ]
    toxic.append(insulting(random, 200_000))
    clean = [
        *(harmless(random, n) for n in range(10, 300, 10)),
        None,
        "",
        "?!",
        "unheard of",
        None,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in toxic + clean])
    )
    scores = [
        row.score
        for row in score_toxicity(docs_df, toxicity_model).select("score").collect()
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert 0 <= min(scores) and max(scores) <= 1


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_toxicity_handles_missing_classes(spark, labels, toxic):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    scores = by_id(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels))
        ),
        "score",
    )
    assert scores[1] == pytest.approx(scores[2]) and (scores[1] >= 0.5) == toxic


def test_toxicity_model_retains_all_tokens_and_shared_bigrams(spark):
    # Distinct synthetic words, each a single token.
    n_words = 510_000
    text = " ".join(f"{n:05x}" for n in range(n_words))
    docs_df = documents(spark, [(1, text), (2, text)])
    labels_df = table(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    model = fit_toxicity(docs_df, labels_df)
    assert len(model.token_keys) == len(model.bigram_keys) == n_words


def test_toxicity_query_accuracy_on_held_out_labels(
    spark, sample_dir, sample_table, sample_corpus
):
    actual = by_id(
        queries.toxicity_scores(spark, sample_dir), "held_out", "score", "predicted"
    )
    assert {i: row[0] for i, row in actual.items()} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in sample_corpus
    }
    assert all(predicted == (score >= 0.5) for _, score, predicted in actual.values())
    held_out = [row for row in sample_table("labels") if actual[row["doc_id"]][0]]
    clean_preds, toxic_preds = (
        [actual[r["doc_id"]][2] for r in held_out if r["toxic"] == t] for t in (0, 1)
    )
    assert np.mean(clean_preds) <= 0.02 and np.mean(toxic_preds) >= 0.6


def test_log_ratios_match_hand_computed_values():
    ratios = log_ratios(np.array([6.0, 0, 0]), np.array([30.0, 30, 0]), prior_count=1)
    assert np.exp(ratios) == pytest.approx([9 / 6, 3 / 6, 1])


def test_quality_metrics_match_reference_on_edge_cases(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram}\n{ngram}",
        f"{ngram} h g f e d c b a",
        "x\nx\nx \n \n \n#<é>\xa0|",
    ]
    texts += [
        *generate_repetitive_corpus(1).values(),
        generate_text(Random(1), 170_000),
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    scored_rows = (
        evaluate_quality(with_clashing_columns(docs_df), trusted=docs_df.limit(0))
        .drop("text")
        .collect()
    )
    for row, text in zip(scored_rows, texts, strict=True):
        expected = brute_force.quality_measures(text)
        assert {name: row[name] for name in expected} == expected
        assert (row.log_ratio, row.kept) == (0, not row.base_failed)
    assert evaluate_quality(docs_df.limit(0), trusted=docs_df).collect() == []


def test_quality_query_matches_reference_and_labels_on_sample(
    spark, sample_dir, sample_table, sample_corpus
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    actual = by_id(result_df, *result_df.columns[1:8])
    assert {i: row[:6] for i, row in actual.items()} == {
        i: tuple(brute_force.quality_measures(text).values())
        for i, text in sample_corpus.items()
    }
    passed_rows = [
        row for row in sample_table("labels") if not actual[row["doc_id"]][5]
    ]
    retention_rates = [
        np.mean([actual[r["doc_id"]][6] for r in passed_rows if r["quality"] == q])
        for q in (0, 1)
    ]
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.99


def test_kneser_ney_matches_hand_computed_values():
    # "ab" occurs three times, "cb" and "aa" once each, so continuation counts are 2 for b, 1 for a.
    a, b, c = map(ord, "abc")
    model = language_id._fit_kneser_ney(
        np.array([[b, b, a], [a, c, a]]), np.array([3, 1, 1])
    )
    models = LanguageModels(2, 3, ["x"], [model], np.zeros(1))
    (actual,) = models.probabilities(np.array([[a, b, c, b], [a, a, a, b]]))
    unigram_probs = np.array([0.25 / 3, 1.25 / 3, 0]) + 0.5 / 3
    assert actual == pytest.approx(
        [*(np.array([0.25, 2.25, 0]) + 1.5 * unigram_probs) / 4, unigram_probs[1]]
    )


def test_identifies_known_languages_and_rejects_unknown(spark):
    random = Random(3)
    rows = [
        (generate_text(random, 40, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for _ in range(80)
    ]
    rows += [(None, "xa"), ("12 34", "none"), ("unmarked", None), *rows[:3]]
    models = fit_languages(
        with_clashing_columns(table(spark, "text string, lang string", rows))
    )
    assert models.languages == list(LANGUAGES)

    texts = [
        generate_text(random, 8, syllables).upper() for syllables in LANGUAGES.values()
    ]
    texts += [
        generate_text(random, 200_000, LANGUAGES["xb"]),
        "quizzically fjord",
        None,
        "",
        "42 ́?",
    ]
    result_df = identify_languages(
        with_clashing_columns(documents(spark, enumerate(texts))), models
    )
    languages, closest, scores = zip(
        *by_id(result_df, "language", "closest", "score").values()
    )
    assert languages == (*LANGUAGES, "xb", *["und"] * 4)
    assert closest[4] in LANGUAGES and closest[5:] == ("und",) * 3
    assert min(scores[:4]) > 0.9 and scores[5:] == (0, 0, 0)


def test_retains_all_ngrams_above_broadcast_limit(spark):
    # Each synthetic text maps the same pattern to a disjoint range of ideographs, so a model that
    # retains all of their n-grams (over a million) assigns them equal likelihood.
    pattern = np.random.default_rng(4).integers(0, 200, 10_500)
    texts = ["".join(map(chr, 0x4E00 + 200 * n + pattern)) for n in range(100)]
    models = fit_languages(
        table(spark, "text string, lang string", [(t, "xa") for t in texts])
    )
    cross_entropies = by_id(
        identify_languages(documents(spark, enumerate(texts)), models), "cross_entropy"
    )
    assert list(cross_entropies.values()) == pytest.approx(
        [cross_entropies[0]] * len(texts)
    )
    assert (
        isinstance(models, language_id.StoredLanguageModels) and cross_entropies[0] < 1
    )


def test_stored_and_broadcast_language_models_give_same_predictions(
    spark, no_broadcast
):
    random = Random(5)
    rows = [
        (generate_text(random, 40, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for _ in range(40)
    ]
    labeled_df = table(
        spark, "text string, lang string", [*rows, (None, "xa"), ("12", "none")]
    )
    texts = [
        generate_text(random, n, syllables)
        for syllables in LANGUAGES.values()
        for n in (1, 8, 70_000)
    ]
    texts += [texts[1], "quizzically fjord", None, "", "42?"]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    broadcast = fit_languages(labeled_df)
    stored = fit_languages(labeled_df, max_broadcast_ngrams=10)
    assert (*stored.limits, stored.temperature) == (
        *broadcast.limits,
        broadcast.temperature,
    )
    expected_df, result_df = (
        identify_languages(docs_df, models) for models in (broadcast, stored)
    )
    assert result_df.columns == expected_df.columns
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_language_is_undetermined_without_training_data(spark):
    models = fit_languages(table(spark, "text string, lang string", []))
    result_df = identify_languages(documents(spark, [(1, "words")]), models)
    assert by_id(result_df, "closest", "cross_entropy", "score") == {
        1: ("und", None, 0)
    }
    assert identify_languages(documents(spark, []), models).collect() == []


def test_language_query_accuracy_on_held_out_documents(spark, sample_dir, sample_table):
    result_df = queries.language_predictions(spark, sample_dir)
    actual = by_id(result_df, "held_out", "lang_pred", "rejected")
    held_out = [row for row in sample_table("documents") if actual[row["doc_id"]][0]]
    assert (
        np.mean([actual[row["doc_id"]][1] == row["lang"] for row in held_out]) >= 0.99
    )
    assert np.mean([actual[row["doc_id"]][2] for row in held_out]) <= 0.03
