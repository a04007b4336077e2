import math
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import PandasCogroupedOps

from editlens.llm import cross_entropy
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    numbered,
    generate_text,
    split,
)

TARGET = numbered(generate_text(seed, 80, "bdg") for seed in range(40))
GENERAL = numbered(
    generate_text(seed, 80, "gkm" if seed % 2 else "bdg") for seed in range(100, 160)
)


def brute_force_losses(target, background, docs, discount):
    """Return the token count, mean target loss and mean background loss for each doc_id."""
    vocabulary = {word for row in target + background for word in split(row["text"])}

    def get_bigrams(row):
        return list(
            pairwise([0, *(w if w in vocabulary else 1 for w in split(row["text"])), 0])
        )

    def fit_bigram_model(rows):
        bigram_counts = Counter(bigram for row in rows for bigram in get_bigrams(row))
        distinct_successors = Counter(first for first, _ in bigram_counts)
        total = bigram_counts.total()
        context_counts, unigram_counts = (
            Counter(bigram[i] for bigram in bigram_counts.elements()) for i in (0, 1)
        )

        def compute_loss(first, second):
            prob = (unigram_counts[second] + 1) / (total + len(vocabulary) + 2)
            if context_counts[first]:
                discounted_count = max(bigram_counts[first, second] - discount, 0)
                prob = (
                    discounted_count + discount * distinct_successors[first] * prob
                ) / context_counts[first]
            return -math.log2(prob)

        return compute_loss

    loss_fns = [fit_bigram_model(target), fit_bigram_model(background)]
    bigrams_by_doc = defaultdict(list)
    for row in docs:
        bigrams_by_doc[row["doc_id"]] += get_bigrams(row)
    return {
        doc_id: [
            len(bigrams),
            *(
                sum(loss_fn(*bigram) for bigram in bigrams) / len(bigrams)
                for loss_fn in loss_fns
            ),
        ]
        for doc_id, bigrams in bigrams_by_doc.items()
    }


@pytest.mark.parametrize(
    ("frequent_share", "discount"), [(1e-6, 1.0), (2e-3, 0.75), (2.0, 0.75)], ids=str
)
def test_losses_match_brute_force_for_each_bigram_lookup_path(
    spark, frequent_share, discount
):
    background = GENERAL + EDGE_CASE_DOCS
    eval_rows = [*background, {"doc_id": 999, "text": "never seen ba ba ba"}]
    models = cross_entropy.fit(
        make_docs_df(spark, TARGET),
        make_docs_df(spark, background),
        frequent_share=frequent_share,
        discount=discount,
    )
    expected = brute_force_losses(TARGET, background, eval_rows, discount)
    for doc_id, *metrics, score in values(
        cross_entropy.score(make_docs_df(spark, eval_rows), models)
    ):
        assert metrics == pytest.approx(expected.pop(doc_id), abs=1e-4)
        assert score == pytest.approx(metrics[2] - metrics[1])
    assert not expected


def test_distinguishes_rare_words_in_large_corpus(spark):
    # With three million filler words, each rare word is less than a millionth of the synthetic corpus.
    background = numbered(["ba " * 100_000] * 30 + ["twice", "twice", "once"])
    models = cross_entropy.fit(make_docs_df(spark, []), make_docs_df(spark, background))
    scored_df = cross_entropy.score(
        make_docs_df(spark, numbered(["twice", "once", "never"])), models
    )
    seen_twice_loss, seen_once_loss, unseen_loss = values(
        scored_df.sort("doc_id"), "background_loss"
    )
    assert seen_twice_loss < seen_once_loss
    assert unseen_loss - seen_once_loss == pytest.approx(0.5, abs=1e-4)
    assert models.vocabulary.size == len({"ba", "twice", "once"}) + 2


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    target_df = make_docs_df(spark, TARGET)
    background_df = make_docs_df(spark, GENERAL)
    eval_rows = GENERAL + [{"doc_id": 999, "text": generate_text("unseen", 200)}]
    broadcast_sizes, results = [], []
    for share in (1e-6, 1e-2, 2.0):
        models = cross_entropy.fit(
            target_df, background_df, frequent_share=share, shard_bytes=2**12
        )
        broadcast_sizes.append(len(models.vocabulary.frequent))
        results.append(
            sorted(values(cross_entropy.score(make_docs_df(spark, eval_rows), models)))
        )
    assert broadcast_sizes[0] > 200 >= broadcast_sizes[1] > broadcast_sizes[2] == 0
    assert results[0] == results[1] == results[2]
    expected = brute_force_losses(TARGET, GENERAL, eval_rows, 1.0)
    assert {doc_id: metrics for doc_id, *metrics, _ in results[0]} == {
        doc_id: pytest.approx(metrics, abs=1e-4) for doc_id, metrics in expected.items()
    }


def test_losses_match_brute_force_with_multipart_shards(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "PART_BYTES", 2**8)
    target_df = make_docs_df(spark, TARGET)
    background_df = make_docs_df(spark, GENERAL)
    eval_rows = [
        *GENERAL,
        *EDGE_CASE_DOCS,
        {"doc_id": 999, "text": generate_text("unseen", 200)},
    ]
    models = cross_entropy.fit(
        target_df, background_df, frequent_share=1e-2, shard_bytes=2**14
    )
    assert models.bigrams.count() > models.shards > 1
    result = values(cross_entropy.score(make_docs_df(spark, eval_rows), models))
    expected = brute_force_losses(TARGET, GENERAL, eval_rows, 1.0)
    assert {doc_id: metrics for doc_id, *metrics, _ in result} == {
        doc_id: pytest.approx(metrics, abs=1e-4) for doc_id, metrics in expected.items()
    }


def test_large_shard_lookup_uses_bounded_memory(spark, monkeypatch):
    original_apply = PandasCogroupedOps.applyInArrow
    memory_peaks = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def apply_with_memory_tracing(cogrouped, func, schema):
        def traced_func(lookups, shard):
            tracemalloc.start()
            result = func(lookups, shard)
            memory_peaks.add([tracemalloc.get_traced_memory()[1]])
            tracemalloc.stop()
            return result

        return original_apply(cogrouped, traced_func, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_memory_tracing)
    monkeypatch.setattr(cross_entropy.corpus, "shard_count", lambda *_: 1)
    # Use synthetic words in random order so that nearly all bigrams are distinct.
    rng = Random(1)
    words = [f"w{i}" for i in range(20_000)]
    texts = (" ".join(rng.choices(words, k=5_000)) for _ in range(300))
    docs_df = make_docs_df(spark, numbered(texts))
    models = cross_entropy.fit(make_docs_df(spark, []), docs_df)
    assert values(cross_entropy.score(docs_df, models), "n_tokens") == [5_001] * 300
    assert max(memory_peaks.value) < 100 * 2**20


def test_unseen_in_domain_texts_score_higher(spark):
    models = cross_entropy.fit(
        make_docs_df(spark, TARGET), make_docs_df(spark, GENERAL)
    )
    unseen_rows = numbered(
        generate_text(seed, 80, "gkm" if seed % 2 else "bdg")
        for seed in range(500, 540)
    )
    scores = values(
        cross_entropy.score(make_docs_df(spark, unseen_rows), models).sort("doc_id"),
        "score",
    )
    assert min(scores[::2]) > 0 > max(scores[1::2])


def test_empty_tables(spark):
    empty_df = make_docs_df(spark, [])
    models = cross_entropy.fit(empty_df, empty_df)
    assert cross_entropy.score(empty_df, models).isEmpty()
    scored_df = cross_entropy.score(make_docs_df(spark, numbered(["a b"])), models)
    assert values(scored_df) == [(0, 3, 1.0, 1.0, 0.0)]
