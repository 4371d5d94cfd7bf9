"""Test held-out accuracy and edge cases for the language, quality and toxicity classifiers."""

import numpy as np
import pytest
from pytest import approx

from mailtide.llm import toxicity
from mailtide.llm.language import fit_language_model, identify_languages
from mailtide.llm.quality import fit_quality_model, score_quality
from mailtide.llm.sampling import class_sizes, stratified_sample
from mailtide.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm import brute_force
from tests.llm.corpora import TOXIC_WORDS, SYLLABLES, make_documents_df, generate_text

N_TRAIN = 400


def spoiled(number):
    """Generate low-quality text: all caps with exclamation marks, or symbols between words."""
    text = generate_text(number, 40 + number % 90)
    return text.upper().replace(" ", "!! ") if number % 2 else text.replace(" ", "### ")


def insulting(number):
    words = generate_text(number, 40 + number % 90).split(" ")
    for pos in range(number % 7, len(words), 25):
        words[pos] = TOXIC_WORDS[(number // 3 + pos) % len(TOXIC_WORDS)]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 10 + n % 150, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 200)
    ]
    rows += [
        (-1, None, "xx"),
        (-2, "123", "yy"),
        (-3, "word", None),
        (None, "word", "zz"),
    ]
    return fit_language_model(
        make_documents_df(spark, rows + rows[:5], "lang"), sample_rows=50
    )


class TestLanguages:
    def test_identifies_held_out_texts_and_rejects_unknown_languages(
        self, spark, model
    ):
        expected = [*SYLLABLES] * 30
        rows = [
            (n, generate_text(-n, 5 + 3 * n, lang)) for n, lang in enumerate(expected)
        ]
        # Synthetic text with scripts and spellings absent from the training data.
        unknown_texts = [
            generate_text(1, 60).translate({c: c + 975 for c in range(97, 123)}),
            generate_text(2, 80)[::-1],
        ]
        docs = make_documents_df(spark, [*rows, *enumerate(unknown_texts, 1000)])
        *known_rows, cyrillic_row, reversed_row = sorted(
            identify_languages(docs, model).collect()
        )
        assert model.languages == ("de", "en", "es")
        assert [(row.lang_pred, row.rejected) for row in known_rows] == [
            (x, False) for x in expected
        ]
        assert (
            cyrillic_row.rejected
            and reversed_row.rejected
            and cyrillic_row.lang_pred in model.languages
        )

    def test_handles_edge_cases(self, model, odd_docs, odd_rows):
        predictions = identify_languages(odd_docs, model).collect()
        rows = brute_force.drop_null_ids(odd_rows)
        assert sorted(row.doc_id for row in predictions) == sorted(
            doc_id for doc_id, _ in rows
        )
        non_alpha_ids = sorted(i for i, text in rows if not any(map(str.isalpha, text)))
        undetermined = sorted(row for row in predictions if row.lang_pred == "und")
        assert undetermined == [(doc_id, "und", 0, True) for doc_id in non_alpha_ids]
        assert all(0 <= row.score <= 1 for row in predictions)

    def test_handles_empty_training_set(self, spark, no_docs):
        model = fit_language_model(no_docs)
        assert identify_languages(no_docs, model).collect() == []
        predictions = identify_languages(
            make_documents_df(spark, [(1, "word"), (2, None)]), model
        )
        assert sorted(predictions.collect()) == [
            (1, "und", 0, False),
            (2, "und", 0, True),
        ]


CLASSIFIERS = {
    "quality": (fit_quality_model, score_quality, spoiled, 0),
    "toxic": (fit_toxicity_model, score_toxicity, insulting, 1),
}


@pytest.mark.parametrize("column", CLASSIFIERS)
class TestScores:
    def test_held_out_accuracy_and_edge_cases(self, spark, odd_docs, odd_rows, column):
        fit, score, make_flagged_text, flagged_label = CLASSIFIERS[column]
        rows = [
            (n, generate_text(n, 40 + n % 90) if n % 3 else make_flagged_text(n))
            for n in range(N_TRAIN + 150)
        ]
        true_labels = [flagged_label ^ bool(n % 3) for n, _ in rows]
        train_labels = [*enumerate(true_labels[:N_TRAIN]), (1, true_labels[1])]
        train_labels += [(2, None), (None, 1), (-5, 0), (4, 7)]
        labels_df = spark.createDataFrame(train_labels, f"doc_id bigint, {column} int")
        docs = make_documents_df(spark, [*rows, rows[0], (-5, None)])
        model = fit(docs, labels_df.selectExpr("*", "'' as text", "0 as label"))
        scores = dict(score(docs, model).collect())
        assert (
            np.mean(
                [round(scores[n]) == true_labels[n] for n in range(N_TRAIN, len(rows))]
            )
            >= 0.97
        )

        predictions = score(odd_docs, model).collect()
        texts = brute_force.drop_null_ids(odd_rows)
        assert len(predictions) == len(texts) and all(
            0 <= row.score <= 1 for row in predictions
        )
        text_scores = {(text, dict(predictions)[doc_id]) for doc_id, text in texts}
        assert len(text_scores) == len(dict(text_scores))

    def test_single_class_or_empty_labels_use_smoothed_prior(
        self, spark, blank_docs, no_docs, column
    ):
        fit, score, *_ = CLASSIFIERS[column]
        labels_df = spark.createDataFrame(
            [(1, 0), (2, 0)], f"doc_id bigint, {column} int"
        )
        (prior,) = {
            row.score for row in score(blank_docs, fit(blank_docs, labels_df)).collect()
        }
        assert 0.15 < prior < 0.3
        assert score(no_docs, fit(no_docs, labels_df.limit(0))).collect() == []


def test_ftrl_matches_published_update_rule_and_yields_sparse_weights():
    rng = np.random.default_rng(0)
    settings = toxicity.FtrlSettings(alpha=0.5, l1=2, passes=1)
    features = (rng.random((200, 12)) < 0.3).astype(np.float32)
    labels = features[:, 0].astype(int)
    z, n, intercept, squared_errors = np.zeros(12), np.zeros(12), 0, 0

    def compute_weights():
        return np.where(
            abs(z) <= 2, 0, -(z - 2 * np.sign(z)) / ((1 + np.sqrt(n)) / 0.5 + 0.1)
        )

    for x, label in zip(features, labels):
        error = 1 / (1 + np.exp(-compute_weights() @ x - intercept)) - label
        gradient = error * x
        z += (
            gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / 0.5 * compute_weights()
        )
        n, squared_errors = n + gradient**2, squared_errors + error**2
        intercept -= 0.5 * error / (1 + np.sqrt(squared_errors))
    sparse_rows = [(np.flatnonzero(x), x[x > 0]) for x in features]
    weights, actual_intercept = toxicity.train_ftrl(
        sparse_rows, labels, np.ones(2), 0, settings
    )
    assert [*weights[:12], actual_intercept] == approx(
        [*compute_weights(), intercept], abs=1e-4
    )
    assert weights[0] > 1 and np.count_nonzero(weights) < 12


def test_stratified_sample_respects_row_and_size_limits_regardless_of_partitioning(
    spark,
):
    docs = spark.range(3000).selectExpr(
        "id as doc_id",
        "string(id % 2) as label",
        "repeat('x', 10 + 90 * int(id % 2)) as text",
    )
    sample, repartitioned_sample = (
        sorted(
            stratified_sample(
                df, df.drop("text"), class_sizes(docs), 100, 2000
            ).collect()
        )
        for df in (docs, docs.repartition(3))
    )
    assert sample == repartitioned_sample
    assert [row.label for row in sample] == ["0"] * 100 + ["1"] * 20
