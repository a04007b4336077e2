"""Test the built-in queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from editlens.llm import duckdb_sql, queries
from editlens.llm.corpus import read
from editlens.runtime import park
from tests.builders import sorted_values, values
from tests.comparison import assert_matches_sql
from tests.llm.samples import EDGE_CASE_DOCS, make_docs_df, generate_text


def copy_with_transforms(sample_dir, output_dir, **transforms):
    """Copy the sample tables, applying any per-table transforms, and return the output path."""
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = transforms.get(name, list)(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def compute_roc_auc(scores_and_labels):
    positive_scores, negative_scores = (
        [s for s, label in scores_and_labels if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (p > n) + (p == n) / 2 for p in positive_scores for n in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


@pytest.mark.parametrize(
    "name",
    ["exact_copies", "benchmark_overlap", "repeated_passages", "formatted_chats"],
)
def test_query_matches_duckdb_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, getattr(duckdb_sql, name.upper()), sample_dir)


def test_toxicity_ranks_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    held_out_df = scored_df.filter("held_out").join(
        read(spark, sample_dir, "labels"), "doc_id"
    )
    assert compute_roc_auc(values(held_out_df, "score", "toxic")) >= 0.8

    def flip_held_out_labels(rows):
        held_out_mask = (
            zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in rows
        )
        return [
            row | {"toxic": row["toxic"] ^ is_held_out}
            for row, is_held_out in zip(rows, held_out_mask)
        ]

    rescored_df = queries.toxicity_scores(
        spark, copy_with_transforms(sample_dir, tmp_path, labels=flip_held_out_labels)
    )
    assert sorted_values(rescored_df) == sorted_values(scored_df)


def test_predicts_language_of_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def mask_held_out_labels(rows):
        held_out_mask = (
            zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in rows
        )
        return [
            row | {"lang": "hidden"} if is_held_out else row
            for row, is_held_out in zip(rows, held_out_mask)
        ]

    predictions_df = queries.languages(
        spark,
        copy_with_transforms(sample_dir, tmp_path, documents=mask_held_out_labels),
    )
    held_out_df = predictions_df.filter("held_out").join(
        read(spark, sample_dir, "documents"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_quality_scores_rank_held_out_documents(spark, sample_dir, tmp_path):
    data_dir = copy_with_transforms(sample_dir, tmp_path, labels=lambda rows: rows[::2])
    held_out_labels_df = read(spark, sample_dir, "labels").subtract(
        read(spark, data_dir, "labels")
    )
    scored_df = queries.quality_scores(spark, data_dir).join(
        held_out_labels_df, "doc_id"
    )
    assert compute_roc_auc(values(scored_df, "score", "quality")) >= 0.75


def test_pipeline_drops_injected_bad_documents_and_keeps_clean_ones(
    spark, sample_dir, tmp_path
):
    long_text = generate_text("copied", 3_000)
    benchmark_text = read(spark, sample_dir, "benchmark").first().text
    injected_texts = {
        "clean": long_text,
        "exact copy": long_text.replace(" ", "", 5),
        "near copy": f"{long_text.upper()} more",
        "leak": f"{generate_text('leak', 100)} {benchmark_text}",
        "toxic": f"{generate_text('toxic', 100)} fuzzwit",
        **{i: f"{generate_text(i, 50)} fuzzwit" for i in range(20)},
        **{i: generate_text(i, 200) for i in range(20, 60)},
    }
    doc_ids = {name: doc_id for doc_id, name in enumerate(injected_texts, 10**6)}
    docs = [
        {"doc_id": doc_ids[name], "text": injected_texts[name], "source": "planted"}
        for name in injected_texts
    ]
    labels = [{"doc_id": doc_ids[i], "toxic": int(i < 20)} for i in range(60)]
    data_dir = copy_with_transforms(
        sample_dir, tmp_path, documents=docs.__add__, labels=labels.__add__
    )

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == [*read(spark, data_dir, "documents").columns, "epoch"]
    # The source is small enough to be upsampled to the maximum number of epochs.
    expected = {doc_ids[name]: 2 for name in ("clean", *range(20, 60))}
    assert Counter(values(mixed_df.filter("source = 'planted'"), "doc_id")) == expected


@pytest.mark.parametrize(
    ("rows", "left"), [(EDGE_CASE_DOCS[:-1], [11, 6, 6, 6]), ([], [0] * 4)]
)
def test_stages_handle_edge_case_and_empty_tables(
    spark, sample_dir, tmp_path, rows, left
):
    data_dir = copy_with_transforms(sample_dir, tmp_path, labels=lambda _: [])
    docs_df = input_df = make_docs_df(spark, rows)
    *filter_stages, (_, mix_sources) = corpus_pipeline.STAGES
    for (name, stage), expected_count in zip(filter_stages, left, strict=True):
        docs_df = park(stage(spark, docs_df, data_dir), name)
        assert (docs_df.dtypes, docs_df.count()) == (input_df.dtypes, expected_count)
    assert mix_sources(spark, docs_df, data_dir).isEmpty() == (not rows)
