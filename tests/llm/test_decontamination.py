import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from editlens.llm.decontamination import drop_contaminated, find_contamination
from editlens.llm.fm_index import FMIndex, suffix_array
from tests.builders import sorted_values, values
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_nulls_last,
    numbered,
    generate_text,
)

QUESTION = generate_text("question", 25).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:15])),
    (10, " ".join(QUESTION[5:15])),
    (11, "Short: Éa item"),
    (12, generate_text("end", 40)),
    (None, "nameless"),
    (13, "?!"),
    (14, None),
    (15, "la " * 12),
]
DOCS = numbered(
    [
        f"{generate_text(0, 30)} {', '.join(QUESTION).upper()} {generate_text(1, 30)}",
        " ".join(QUESTION[:9]),
        " ".join(QUESTION[9:19]),
        f"{' '.join(QUESTION[:10])} x {'_'.join(QUESTION[-10:])}",
        "short éa item, SHORT-Éa-ITEM short Éa item",
        "a nameless one",
        "la " * 500,
        *(generate_text(seed, 60) for seed in range(30)),
    ]
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(row):
    doc_words = split_words(row["text"])
    matched_positions = set()
    matched_item_ids = set()
    for item_id, text in BENCHMARK_ITEMS:
        item_words = split_words(text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return (
        row["doc_id"],
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 250}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    result_df = find_contamination(
        make_docs_df(spark, DOCS + EDGE_CASE_DOCS, 1), benchmark(spark), **sizes
    )
    expected = sort_nulls_last(map(brute_force, DOCS + EDGE_CASE_DOCS))
    assert sorted_values(result_df, "doc_id", "n_words", "n_hit", "items") == expected


def test_removes_merged_spans_and_preserves_remaining_text(spark):
    result_df = find_contamination(
        make_docs_df(spark, DOCS[3:6]), benchmark(spark)
    ).orderBy("doc_id")
    assert values(result_df, "spans", "clean_text") == [
        ([(0, 10), (11, 21)], " x "),
        ([(3, 9)], "short éa item, "),
        ([(1, 2)], "a  one"),
    ]


def test_filter_keeps_clean_rows_unchanged(spark):
    clean_rows = [row for row in DOCS + EDGE_CASE_DOCS if not brute_force(row)[2]]
    filtered_df = drop_contaminated(
        make_docs_df(spark, DOCS + EDGE_CASE_DOCS), benchmark(spark)
    )
    assert sorted_values(filtered_df) == sorted_values(make_docs_df(spark, clean_rows))


def test_empty_tables(spark):
    assert find_contamination(make_docs_df(spark, []), benchmark(spark)).isEmpty()
    result_df = find_contamination(make_docs_df(spark, DOCS), benchmark(spark, []))
    assert set(values(result_df, "n_hit")) == {0}


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=200),
    st.lists(st.sampled_from([1, 1, 2, 3]), min_size=1, max_size=6),
)
def test_fm_index_search_matches_linear_scan(symbols, pattern):
    with_sentinel = [*symbols, 0]
    expected_suffix_array = sorted(
        range(len(with_sentinel)), key=lambda i: with_sentinel[i:]
    )
    assert suffix_array(np.array(with_sentinel)).tolist() == expected_suffix_array

    index = FMIndex(np.array(symbols, np.int64))
    pattern_lengths = np.array([len(pattern)])
    encoded_pattern = np.array(
        [symbol if symbol in symbols else -1 for symbol in pattern]
    )
    (start,), (count,) = index.search(encoded_pattern, pattern_lengths, pattern_lengths)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected
