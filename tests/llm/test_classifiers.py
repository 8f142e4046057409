import itertools
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import language, quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    create_corpus_df,
    get_physical_plan,
    table,
)
from tests.support import collect_sorted_rows

# Deliberately corrupted text.
SPAM_TEXT = "BUY!! NOW!! THE!! BEST!! DEAL!! " * 8


@pytest.fixture(scope="module")
def quality_model(spark, sample):
    return queries.quality_model(spark, sample.folder)


@pytest.fixture(scope="module")
def good_lines(sample):
    texts = column(sample.folder, "documents", "doc_id", "text")
    labels = column(sample.folder, "labels", "doc_id", "quality")
    lines = (
        line
        for doc_id, label in labels.items()
        if label
        for line in texts[doc_id].split("\n")
    )
    return [line for line in lines if 200 < len(line) < 300]


def test_quality_model_accuracy_on_held_out_documents(spark, sample):
    scores = queries.document_quality(spark, sample.folder)
    assert (
        "Exchange" not in get_physical_plan(scores)
        and get_physical_plan(scores).count("ArrowEvalPython") == 1
    )
    rows_by_id = collect_by_id(scores)
    labels = column(sample.folder, "labels", "doc_id", "quality")
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    for label in (0, 1):
        rows = [
            rows_by_id[doc_id]
            for doc_id in labels
            if labels[doc_id] == label and rows_by_id[doc_id].held_out
        ]
        assert np.mean([row.predicted == label for row in rows]) >= 0.95


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2]
    transitions = rng.normal(size=(2, 2))
    sequences = [rng.normal(0, 2, length) for length in lengths]
    expected_marginals = []
    expected_counts = np.zeros((2, 2))
    for emissions in sequences:
        paths = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_marginals += list(weights @ paths / weights.sum())
        np.add.at(
            expected_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    lines_before = np.concatenate([np.arange(length) for length in lengths])
    lines_after = np.repeat(lengths, lengths) - lines_before - 1
    marginals, counts = quality.forward_backward(
        np.concatenate(sequences), transitions, lines_before, lines_after
    )
    assert marginals == pytest.approx(expected_marginals) and counts == pytest.approx(
        expected_counts
    )


def test_lines_are_labelled_individually_and_weighted_by_length(
    spark, quality_model, good_lines
):
    documents = create_corpus_df(
        spark,
        {1: "\n".join([*good_lines[:3], "", SPAM_TEXT, SPAM_TEXT, *good_lines[3:5]])},
    )
    lines = sorted(quality.label_lines(documents, quality_model).collect())
    assert [line.line for line in lines if line.good < 0.5] == [4, 5] and len(
        lines
    ) == 7
    weighted_mean = np.average(
        [line.good for line in lines], weights=[line.n_bytes for line in lines]
    )
    score = documents.select(quality.quality_score("text", quality_model)).first()[0]
    assert score == pytest.approx(weighted_mean)


def test_quality_score_is_robust_to_line_truncation(quality_model, good_lines):
    scores = quality_model.scores(
        pa.array(line[:-20].rstrip(". ") for line in good_lines)
    )
    assert (scores >= 0.7).mean() > 0.97


def test_quality_scoring_handles_edge_cases(spark, quality_model, good_lines):
    long_text = "\n".join(good_lines[:5] + [SPAM_TEXT] * 20_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (9, good_lines[0]),
        (9, good_lines[0]),
    ]
    documents = create_corpus_df(spark, rows)
    score = quality.quality_score("text", quality_model)
    scores = dict(documents.select("doc_id", score).collect())
    assert scores[0] == scores[1] == scores[2] == 0 and scores[6] < 0.01
    assert all(0 <= score <= 1 for score in scores.values())
    filtered = quality.filter_by_quality(
        documents.where("doc_id NOT IN (3, 4, 5)"), quality_model
    )
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        documents.where("doc_id = 9")
    )


def test_quality_model_without_valid_labels_rejects_nothing(spark):
    labels = table(
        spark, [(1, None), (None, 1), (1, 7), (2, 1)], "doc_id long, quality int"
    )
    documents = create_corpus_df(spark, {1: "Some words."})
    model = quality.fit_quality_model(documents, labels)
    assert documents.select(quality.quality_score("text", model)).first()[0] == 1
    assert quality.filter_by_quality(create_corpus_df(spark, {}), model).count() == 0


def test_language_identification_accuracy_on_held_out_documents(spark, sample):
    predictions = queries.document_languages(spark, sample.folder)
    assert "Exchange" not in get_physical_plan(predictions)
    rows_by_id = collect_by_id(predictions)
    languages = column(sample.folder, "documents", "doc_id", "lang")
    assert rows_by_id.keys() == languages.keys() and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[doc_id]
                for doc_id, row in rows_by_id.items()
                if row[1]
            ]
        )
        > 0.98
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = language.LanguageModel.untrained(("a", "b", "c"), 2, rng)
    model = replace(model, embeddings=model.embeddings.astype(np.float64))
    windows = rng.integers(0, 256, (4, language.WINDOW_BYTES + 4))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(4), labels]).mean()

    for weights, gradient in zip(
        model.weights(), model.gradients(windows, labels), strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient[index], rel=0.02
        )


def test_language_identification_uses_full_text_and_returns_und_without_letters(spark):
    english = "the river runs past the mill "
    greek = "το ποτάμι περνά τον μύλο "
    rows = [(1, english * 9, "en"), (2, greek * 9, "el")]
    rows += [(3, "123", "xx"), (4, english, None), (5, None, "yy")]
    training_data = table(spark, rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(training_data, steps=60)
    assert model.languages == ("el", "en")
    texts = [None, "", "12 … ½!", english * 5000 + greek * 40_000, english.upper()]
    documents = create_corpus_df(spark, [*enumerate(texts), (4, texts[4])])
    predictions = collect_sorted_rows(language.identify_languages(documents, model))
    assert [row[1] for row in predictions] == ["und", "und", "und", "el", "en", "en"]
    assert predictions[0][2] == 0 and 0.8 < predictions[3][2] < 0.98


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "ja", "de")], ("de", 1.0))]
)
def test_language_identification_with_empty_or_single_row_training_data(
    spark, rows, expected
):
    training_data = table(spark, rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(training_data)
    predictions = language.identify_languages(
        create_corpus_df(spark, {1: "text"}), model
    )
    assert collect_sorted_rows(predictions) == [(1, *expected)]
    assert language.identify_languages(training_data, model).count() == len(rows)
