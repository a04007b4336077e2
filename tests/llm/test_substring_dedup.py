from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext

from editlens.llm.substring_dedup import _assign_shards, remove_duplicate_substrings
from tests.builders import sorted_values, values
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_nulls_last,
    numbered,
    generate_text,
    split,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_dedup(rows, window):
    tokenized_docs = [split(row["text"]) for row in rows]
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for row, words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append((row["doc_id"], len(words), len(removed_positions), kept_text))
    return sort_nulls_last(expected)


def make_overlapping_docs():
    """Build documents with overlapping, roughly window-sized excerpts and varied whitespace."""
    rng = Random(4)
    passage = generate_text("passage", 900).split()
    texts = [
        "echo " * 35,
        "round " * 36,
        f"{generate_text('twice', 35)} and {generate_text('twice', 35)}",
    ]
    for i in range(60):
        start = rng.randrange(850)
        length = rng.randint(30, 60)
        excerpt = rng.choice([" ", "\n", " \t"]).join(passage[start : start + length])
        boilerplate = generate_text("hot", 50) if i % 3 == 0 else ""
        texts.append(
            f"{generate_text(i, i)} {excerpt} {generate_text(-i, 9)} {boilerplate}"
        )
    return numbered(
        [*texts, generate_text("end", 40), generate_text("hot", 50).upper()]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 50_000, "automaton_bytes": 500}])
def test_dedup_matches_brute_force_across_shard_sizes(spark, sizes):
    rows = make_overlapping_docs() + EDGE_CASE_DOCS
    deduped_df = remove_duplicate_substrings(make_docs_df(spark, rows), **sizes)
    assert sorted_values(deduped_df, *COLUMNS) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize("window", [1, 6, 11])
def test_handles_two_word_vocabulary_with_mostly_duplicate_anchors(spark, window):
    rng = Random(window)
    rows = numbered(
        " ".join([*rng.choices("ab", k=length), str(length)]) for length in range(60)
    )
    deduped_df = remove_duplicate_substrings(
        make_docs_df(spark, rows), window, shard_bytes=700
    )
    assert sorted_values(deduped_df, *COLUMNS) == brute_force_dedup(rows, window)


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = numbered(generate_text(seed, 40) for seed in range(400))
    rows += [{"doc_id": None, "text": generate_text("hot", 40)}] * 200
    docs_df = make_docs_df(spark, rows)
    sharded_df, num_shards = _assign_shards(docs_df, shard_bytes=8_000)
    assert (
        max(values(sharded_df.groupBy("shard").count(), "count"))
        < 2 * len(rows) / num_shards
        < 200
    )
    deduped_df = remove_duplicate_substrings(docs_df, shard_bytes=8_000)
    assert sorted_values(deduped_df, *COLUMNS) == brute_force_dedup(rows, 35)


def test_removed_spans_are_correct_after_task_retries(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    docs_df = make_docs_df(spark, numbered(["a b c d x a b c", "y b c d"])).select(
        "doc_id", "text"
    )
    deduped_df = remove_duplicate_substrings(
        docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema), window=3
    )
    assert values(deduped_df.orderBy("doc_id"), "spans") == [[(0, 4), (5, 8)], [(1, 4)]]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS[:3]])
def test_tables_without_words(spark, rows):
    assert sorted_values(
        remove_duplicate_substrings(make_docs_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows, 35)
