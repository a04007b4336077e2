from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from editlens.llm import corpus
from editlens.llm.arrays import slices_within_budget
from editlens.llm.packed import BLOCKS, Packing, make_records
from editlens.llm.words import Words
from tests.builders import sorted_values
from tests.llm.samples import make_docs_df, numbered, split


@given(st.lists(st.text("ab é\t\n\x1c\xa0")))
def test_word_tokenization_matches_regex(texts):
    words = Words([text.encode() for text in texts])
    word_ids, vocabulary = words.numbered()
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert vocabulary.take(word_ids).to_pylist() == [
        w.encode() for t in texts for w in split(t)
    ]


def test_spans_merge_within_a_text_but_not_across_texts():
    words = Words([b"a b  c d", b"", b"e f g"])
    spans = words.merged_spans(np.array([2, 1, 3, 4, 6]), np.array([3, 3, 4, 5, 7]))
    assert [
        [tuple(span.values()) for span in text_spans]
        for text_spans in spans.to_pylist()
    ] == [
        [(1, 4)],
        [],
        [(0, 1), (2, 3)],
    ]
    assert words.without(spans) == [b"a ", b"", b" f "]


def test_oversized_item_gets_its_own_slice():
    assert list(slices_within_budget([2, 3, 9, 0, 5], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@pytest.mark.parametrize("fan_out", [64, 3])
def test_packed_totals_are_exact_for_single_and_multi_stage_aggregation(spark, fan_out):
    packing = Packing(shards=20, width=2, fan_out=fan_out)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield packing.pack(make_records((ids % 97 - 48) << 56, -ids))

    blocks_df = spark.range(5_000, numPartitions=3).mapInArrow(pack_batches, BLOCKS)
    totals_df = packing.totals(
        blocks_df,
        lambda sums: pa.record_batch(list(sums), ["key", "sum"]),
        "key long, sum long",
    )
    expected = Counter()
    for i in range(5_000):
        expected[(i % 97 - 48) << 56] -= i
    assert sorted_values(totals_df) == sorted(expected.items())


def test_training_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    def draw_sample(num_partitions, max_rows, max_bytes):
        docs_df = make_docs_df(
            spark, numbered(f"{n:010d}" for n in range(50)), num_partitions
        )
        labeled_df = docs_df.withColumn("label", lit(1))
        return corpus.training_sample(
            labeled_df, corpus.seeded_uniform(1), max_rows, max_bytes
        )

    assert len(draw_sample(2, 100, 10_000)) == 50
    assert len(row_limited_sample := draw_sample(1, 7, 10_000)) == 7
    assert draw_sample(5, 100, 75) == row_limited_sample
