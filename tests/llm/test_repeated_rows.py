"""Test that partitions stay balanced when duplicates of one row (same doc_id) dominate a table."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from editlens.llm import exact_dedup, mixing, simhash, token_counts
from editlens.operators.joins import ROWS_PER_SALT
from tests.builders import values
from tests.llm.samples import make_docs_df, numbered, generate_text

pytestmark = pytest.mark.usefixtures("as_if_large")

REPEATS = 6 * ROWS_PER_SALT
MIX_SETTINGS = {"weights": [1], "budget_share": 1.5, "max_epochs": 2}


@pytest.fixture
def docs(spark):
    base_df = make_docs_df(
        spark, numbered((generate_text(seed, 5) for seed in range(20)), source="a")
    )
    repeat_count = when(col("doc_id") == 0, REPEATS).otherwise(1)
    return base_df.withColumn(
        "nth", explode(sequence(lit(1), repeat_count))
    ).repartition(4)


def assert_not_skewed(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) >= REPEATS
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_exact_dedup_avoids_skew(docs):
    assert_not_skewed(exact_dedup.mark_duplicates(docs))


def test_near_dedup_avoids_skew(docs):
    assert_not_skewed(simhash.find_near_duplicate_groups(docs))


def test_token_counting_avoids_skew(docs, tmp_path):
    tokenizer = token_counts.Tokenizer.load("piece_bpe_32k.model")
    counts_df = token_counts.count_tokens(docs, tokenizer, str(tmp_path / "cache"))
    assert_not_skewed(counts_df.filter("n_tokens > 0"))


def test_mix_samples_each_duplicate_row_once_or_twice(docs):
    mixed_df = mixing.mix(docs, **MIX_SETTINGS)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert_not_skewed(mixed_df)
    assert mixed_df.count() == pytest.approx(1.5 * docs.count(), abs=1)
    sample_counts = values(
        mixed_df.filter("doc_id = 0").groupBy("nth").count(), "count"
    )
    assert (len(sample_counts), set(sample_counts)) == (REPEATS, {1, 2})


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_copies])
def test_filters_deduplicate_within_partitions_before_shuffle(docs, drop, capsys):
    deduped_df = drop(docs)
    deduped_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
    assert sorted(values(deduped_df, "doc_id")) == list(range(20))
