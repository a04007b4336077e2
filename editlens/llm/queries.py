"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, to_json

from editlens.llm import (
    chat,
    cross_entropy,
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)
from editlens.llm.corpus import read
from editlens.operators.joins import broadcast_if_small
from editlens.runtime import new_scratch_path

MIX = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the documents in ``data_dir``, excluding held-out labels."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_toxicity_held_out())
    return toxicity.fit(read(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are ``held_out`` of training."""
    scored = toxicity.score(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", _is_toxicity_held_out(), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    predicted = language_id.identify_language(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out, "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"), **MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus."""
    docs = read(spark, data_dir, "documents")
    high_quality_ids = (
        read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    target = docs.join(
        broadcast_if_small(high_quality_ids, 8 * high_quality_ids.count()),
        "doc_id",
        "semi",
    )
    return cross_entropy.score(docs, cross_entropy.fit(target, docs))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_dedup.mark_duplicates(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with JSON spans, dropping snapshots of other conversations."""
    chats = chat.format_chats(read(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", to_json("trained_spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and kept-text digest."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read(spark, data_dir, "documents")
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. Creates a new cache if ``cache_dir`` is not given."""
    counted = token_counts.count_tokens(
        read(spark, data_dir, "documents"),
        token_counts.Tokenizer.load(TOKENIZER),
        cache_dir or new_scratch_path(spark, "token-cache"),
    )
    return counted.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def _is_toxicity_held_out() -> Column:
    return _is_held_out(folds=5, fold=0)
