import numpy as np
import pytest

from editlens.llm import language_id
from tests.builders import values
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, numbered, generate_text

# Synthetic languages with largely overlapping alphabets.
LETTERS = {"aa": "bdgkmnp", "bb": "gkmnprs", "cc": "bdmnßçж"}


def make_language_docs(lang, seeds, words=40):
    return [
        {
            "doc_id": seed,
            "text": generate_text(seed, words, LETTERS[lang]),
            "lang": lang,
        }
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_language_docs("aa", range(900)) + make_language_docs(
        "bb", range(900, 990)
    )
    rows += make_language_docs("cc", range(990, 1000))
    return language_id.fit(make_docs_df(spark, rows), max_rows=60, steps=300)


def test_classifies_held_out_texts_including_rare_language(spark, model):
    rows = [
        row
        for i, lang in enumerate(LETTERS, 10)
        for row in make_language_docs(lang, range(100 * i, 100 * i + 50), words=15)
    ]
    predictions_df = language_id.identify_language(make_docs_df(spark, rows), model)
    assert values(predictions_df.orderBy("doc_id"), "lang_pred") == [
        row["lang"] for row in rows
    ]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(1, 2_000, LETTERS['aa'])} {generate_text(2, 20_000, LETTERS['bb']).upper()}"
    predictions_df = language_id.identify_language(
        make_docs_df(spark, numbered([text])), model
    )
    assert values(predictions_df, "lang_pred") == ["bb"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    initial_network = language_id.init_network(3, rng)
    network = language_id.Network(
        *(parameter.astype(np.float64) for parameter in initial_network)
    )
    windows = rng.integers(256, size=(4, 68))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        logits = network.logits(network.pooled(network.responses(windows)))
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[range(4), labels])

    for parameter, gradient in zip(network, network.gradients(windows, labels)):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        parameter[max_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_fits_edge_case_rows_and_predicts_und_for_text_without_letters(spark):
    docs_df = make_docs_df(
        spark, [*EDGE_CASE_DOCS, {"doc_id": 7, "text": "12 € ½!", "lang": "zz"}]
    )
    predictions = values(
        language_id.identify_language(docs_df, language_id.fit(docs_df, steps=5))
    )
    assert len(predictions) == len(EDGE_CASE_DOCS) + 1
    assert {row[0] for row in predictions if row[1:] == ("und", 0)} == {
        -1,
        -2,
        -3,
        None,
        7,
    }
    assert (
        sum(
            lang in ("aa", "bb") and 0.5 <= score <= 1 for _, lang, score in predictions
        )
        == 8
    )


def test_empty_tables(spark, model):
    empty_df = make_docs_df(spark, [])
    single_doc_df = make_docs_df(spark, make_language_docs("aa", [1]))
    assert language_id.identify_language(empty_df, model).isEmpty()
    assert values(
        language_id.identify_language(single_doc_df, language_id.fit(empty_df))
    ) == [(1, "und", 0.0)]
    assert values(
        language_id.identify_language(single_doc_df, language_id.fit(single_doc_df))
    ) == [(1, "aa", 1.0)]
