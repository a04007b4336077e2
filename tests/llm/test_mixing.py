from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from editlens.llm import mixing
from editlens.operators import ordering
from tests.builders import sorted_values, values
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, split

SETTINGS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}


def make_sized_docs(sizes_by_source):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        {"doc_id": n, "text": "w " * size, "source": s}
        for n, (s, size) in enumerate(source_size_pairs)
    ]


def sum_by_source(plan_df):
    return sorted_values(
        plan_df.groupBy("source", "source_size", "target").sum("taken")
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_minimizes_deviation_from_budget(histogram, data):
    sizes, counts = np.array(sorted(histogram.items(), reverse=True)).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected_counts = mixing.fit_budget(sizes, counts, budget, seed=0)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert abs(sizes @ selected_counts - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_across_lengths():
    sizes = np.arange(5_000, 6, -1)
    counts = np.full(4_994, 10**6)
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # Weights in code point order: B 5, a 2, é 1, null 5. B hits its cap first, then null.
    rows = make_sized_docs(
        {"a": [10] * 40, "B": [10] * 10, None: [10] * 30, "é": [10] * 40}
    )
    assert sum_by_source(mixing.plan_mix(make_docs_df(spark, rows), **SETTINGS)) == [
        ("B", 100, 200, 200),
        ("a", 400, pytest.approx(2000 / 3), 670),
        ("é", 400, pytest.approx(1000 / 3), 330),
        (None, 300, 600, 600),
    ]


def test_sampling_depends_only_on_seed_even_with_skewed_lengths(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(ordering, "SMALL_GROUP", 10)
    rows = make_sized_docs(
        {"hot": [7] * 200 + Random(0).choices(range(1, 60), k=100), "unnamed": [9] * 5}
    )

    def build_plan(num_partitions, seed):
        docs_df = make_docs_df(spark, rows, num_partitions)
        return mixing.plan_mix(docs_df, {"hot": 1}, budget_share=0.5, seed=seed)

    baseline_df = build_plan(1, seed=0)
    (_, _, target, sampled_words), unweighted_totals = sum_by_source(baseline_df)
    assert (sampled_words, unweighted_totals) == (round(target), ("unnamed", 45, 0, 0))
    assert (
        sorted_values(baseline_df)
        == sorted_values(build_plan(5, seed=0))
        != sorted_values(build_plan(1, seed=1))
    )


def test_plan_includes_edge_case_rows_and_mix_matches_plan(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS).withColumn("epoch", lit("extra"))
    plan_rows = mixing.plan_mix(docs_df, **SETTINGS).collect()
    expected_sizes = Counter(
        (row["doc_id"], len(split(row["text"]))) for row in EDGE_CASE_DOCS
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    assert all(row.copies <= 2 * bool(row.size) for row in plan_rows)

    mixed_df = mixing.mix(docs_df, **SETTINGS)
    assert mixed_df.columns == docs_df.columns
    mixed_rows = values(mixed_df, "doc_id", "source", "epoch")
    assert {epoch for *_, epoch in mixed_rows} == {1, 2}
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row[:2] for row in mixed_rows) == expected_counts


def test_empty_table(spark):
    assert mixing.plan_mix(make_docs_df(spark, []), **SETTINGS).isEmpty()
