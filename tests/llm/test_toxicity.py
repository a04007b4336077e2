"""Test the toxicity classifier. All insults and sentences about identity groups are synthetic."""

from itertools import combinations
from random import Random

import pytest

from editlens.llm import toxicity
from tests.builders import sorted_values, values
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, numbered, generate_text

INSULTS = ("vexlow", "vexlowish", "vexlowed", "fuzzwit")


def fit_model(spark, examples, **fit_kwargs):
    labels = [(doc_id, is_toxic) for doc_id, (_, is_toxic) in enumerate(examples)]
    return toxicity.fit(
        make_docs_df(spark, numbered(text for text, _ in examples)),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        **fit_kwargs,
    )


def scores(spark, model, texts):
    return values(
        toxicity.score(make_docs_df(spark, numbered(texts)), model).sort("doc_id"),
        "score",
    )


def example(seed):
    is_toxic = seed % 5 == 0
    insult = Random(seed).choice(INSULTS) if is_toxic else ""
    return f"{generate_text(seed, 30)} {insult}. {generate_text(-seed, 30)}", int(
        is_toxic
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, [example(seed) for seed in range(600)], max_rows=300)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*(example(seed) for seed in range(600, 900)))
    assert [int(score >= 0.5) for score in scores(spark, model, texts)] == list(labels)


def test_detects_unseen_insult_variant_and_insult_at_end_of_long_text(spark, model):
    texts = ["“VEXLOWNESS”", f"{EDGE_CASE_DOCS[-1]['text']} fuzzwit"]
    assert min(scores(spark, model, texts)) > 0.5


def test_ambiguous_word_is_flagged_by_density_not_raw_count(spark):
    def make_text(seed, occurrences):
        return " grub ".join(
            generate_text((seed, part), 60 // (occurrences + 1))
            for part in range(occurrences + 1)
        )

    examples = [(make_text(seed, 5), 1) for seed in range(60)]
    examples += [(make_text(seed, seed % 10 == 0), 0) for seed in range(60, 300)]
    long_text = " ".join(
        clean_text for clean_text, is_toxic in examples if not is_toxic
    )
    texts = [make_text(-1, 1), long_text, make_text(-2, 5)]
    single_score, sparse_score, dense_score = scores(
        spark, fit_model(spark, examples), texts
    )
    assert max(single_score, sparse_score) < 0.5 < dense_score


def test_half_example_augmentation_generalizes_from_many_insults_to_two(
    spark, monkeypatch
):
    insults = [f"{letter * 3}zzle" for letter in "cfhjlqvwxy"]
    insult_groups = (" ".join(Random(seed).sample(insults, 6)) for seed in range(60))
    examples = [
        (f"{generate_text(seed, 60)} {group}", 1)
        for seed, group in enumerate(insult_groups)
    ]
    examples += [(generate_text(seed, 60), 0) for seed in range(60, 400)]
    texts = [
        f"{first} {generate_text(first, 60)} {second}"
        for first, second in combinations(insults, 2)
    ]

    def count_flagged():
        return sum(
            score > 0.5 for score in scores(spark, fit_model(spark, examples), texts)
        )

    assert count_flagged() >= 0.9 * len(texts)
    monkeypatch.setattr(toxicity, "_HALF_IMPORTANCE", 0)
    assert count_flagged() <= 0.1 * len(texts)


def test_class_imbalance_does_not_cause_false_positives(spark):
    examples = [example(5 * i) for i in range(190)]
    examples += [example(5 * i + 1) for i in range(10)]
    texts, labels = zip(*(example(seed) for seed in range(1_000, 1_050)))
    predictions = [
        int(score >= 0.5) for score in scores(spark, fit_model(spark, examples), texts)
    ]
    assert predictions == list(labels)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    # Simulate label bias: most sentences about one group are labeled toxic even without an insult.
    examples = [example(seed) for seed in range(300)]
    examples += [
        (f"{generate_text(n, 9)} gay people {generate_text(-n, 9)}", int(n % 8 > 0))
        for n in range(60)
    ]
    examples += [
        (f"{generate_text(n, 9)} straight people {generate_text(-n, 8)}", 0)
        for n in range(60, 400)
    ]
    texts = ["I know gay people", "I know straight people", "gay people are fuzzwit"]

    biased_score, counterfactual_score, _ = scores(
        spark, fit_model(spark, examples, pairing=0), texts
    )
    assert biased_score > 0.5 > counterfactual_score
    debiased_score, counterfactual_score, insult_score = scores(
        spark, fit_model(spark, examples), texts
    )
    assert max(debiased_score, counterfactual_score) < 0.5 < insult_score
    assert abs(debiased_score - counterfactual_score) < 0.2


def test_counterfactuals_swap_whole_terms_within_same_category():
    text = "The Woman sang. A blackbird sang! No one"
    pairs = list(
        toxicity.counterfactuals([text], [("woman", "man"), ("black", "white")], seed=0)
    )
    assert set(pairs) == {("the woman sang", "the man sang")}


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs_df = make_docs_df(spark, [*EDGE_CASE_DOCS, {"doc_id": 7, "text": "fuzzwit"}])
    scored_rows = values(toxicity.score(docs_df, model))
    assert len(scored_rows) == len(EDGE_CASE_DOCS) + 1
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for _, score, prediction in scored_rows
    )
    assert (
        len({score for doc_id, score, _ in scored_rows if doc_id in (-1, -2, -3)}) == 1
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert sorted_values(filtered_df) == sorted_values(
        make_docs_df(spark, EDGE_CASE_DOCS)
    )
    assert toxicity.score(make_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("examples", [[], [(None, 0), ("", None), ("a", 0), ("a", 0)]])
def test_model_without_toxic_examples_flags_nothing(spark, examples):
    assert max(scores(spark, fit_model(spark, examples), ["fuzzwit", None])) < 0.5
