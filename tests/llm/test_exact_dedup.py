from collections import Counter, defaultdict
from hashlib import sha256

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from editlens.llm import exact_dedup
from tests.builders import sorted_values, values
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_nulls_last,
    numbered,
    split,
)

# A third of the rows differ only in ASCII whitespace; case and non-ASCII spaces are significant.
SKEWED_DOCS = numbered(
    "h ot" + " " * (n % 4) if n % 3 == 0 else f"text {n % 70}" for n in range(300)
) + [
    {"doc_id": 300, "text": "Hot"},
    {"doc_id": 301, "text": "h\xa0ot"},
    {"text": "h o t  "},
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        text, doc_id = row["text"] or "", row.get("doc_id")
        groups["".join(split(text))].append((-len(text), doc_id is None, doc_id))
    return sort_nulls_last(
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


@pytest.mark.parametrize(
    "counters", [1, 4, 10_000], ids=["none heavy", "one heavy", "all heavy"]
)
def test_dedup_matches_brute_force_with_and_without_heavy_hitters(spark, counters):
    docs_df = make_docs_df(spark, SKEWED_DOCS + EDGE_CASE_DOCS)
    expected = brute_force_dedup(SKEWED_DOCS + EDGE_CASE_DOCS)
    assert sorted_values(exact_dedup.mark_duplicates(docs_df, counters)) == expected
    deduped_df = exact_dedup.drop_copies(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert sorted_values(deduped_df, "doc_id") == [row[0] for row in expected if row[3]]


def test_only_heavy_hitter_group_is_broadcast(spark):
    digests_df = exact_dedup._digests(make_docs_df(spark, SKEWED_DOCS))
    heavy_hitters_df = exact_dedup.heavy_groups(digests_df, counters=4)
    assert values(heavy_hitters_df, "group_size", "winner.merit.identity.doc_id") == [
        (101, 3)
    ]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.lists(st.sampled_from("aaaabbcdefg"), min_size=1)), st.integers(1, 4)
)
def test_misra_gries_undercount_is_within_error_bound(batches, counters):
    summary = exact_dedup.misra_gries(map(pd.Series, batches), counters)
    counts = Counter(value for batch in batches for value in batch)
    assert len(summary) <= counters
    for value, count in counts.items():
        assert count - counts.total() / (counters + 1) <= summary.get(value, 0) <= count


def test_empty_table(spark):
    assert exact_dedup.mark_duplicates(make_docs_df(spark, [])).isEmpty()
