"""Mix sources to target weights with word-level precision, using subset-sum fitting.

A document's size is its word count, split on ASCII whitespace. The budget is allocated to sources
by weight, and whatever a source cannot supply within ``max_epochs`` is redistributed to the others.
Each source is repeated for as many full epochs as fit its target. To fill the remainder, a bounded
knapsack over its size histogram sets a quota per size, and seeded sampling selects the documents.

Null and empty texts have size 0 and are never selected. A null source is treated as its own source.
Rows with null ids and duplicate rows are ordinary documents, and empty input gives empty output.
Documents are never truncated, so a source with few or very long documents may miss its target.
Results are deterministic.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from editlens.llm import corpus
from editlens.llm.words import Words, as_bytes
from editlens.operators.joins import salted_join
from editlens.operators.ordering import find_hot_keys, with_rank
from editlens.runtime import checkpoint_rows, park

# Either a mapping of source to weight (unlisted sources get 0), or a sequence of weights assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Minimum number of budget words reserved for the knapsack. The rest is allocated proportionally.
_BUDGET_RESERVE = 2**16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget_share`` times the total word count.

    Returns one row per input row with ``doc_id``, ``source``, ``size``, the source's
    ``source_size`` and ``target``, the number of ``copies`` and the resulting word count
    (``taken``). Texts are never shuffled.
    """
    return _build_plan(
        _measure_documents(docs), weights, budget_share, max_epochs, seed
    ).select(
        "identity.doc_id",
        "kind.source",
        "kind.size",
        "source_size",
        "target",
        "copies",
        (col("kind.size") * col("copies")).alias("taken"),
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Repeat the rows of ``docs`` according to ``plan_mix``, numbering copies from 1 in ``epoch``.

    An existing ``epoch`` column is overwritten.
    """
    doc_sizes = _measure_documents(docs)
    key_type = f"struct<identity: {corpus.IDENTITY}, source: string>"
    plan_key = struct("identity", "kind.source").cast(key_type).alias("key")
    copy_counts = (
        _build_plan(doc_sizes, weights, budget_share, max_epochs, seed)
        .groupBy(plan_key)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("alike"))
        .where("copies > 0")
    )
    join_key = struct(corpus.identity(), _source()).cast(key_type).alias("key")
    rows = docs.select(struct("*").alias("row"), join_key)
    # Distribute copies evenly across rows with the same join key.
    ranked = _join_and_rank(
        rows, copy_counts, find_hot_keys(doc_sizes.select(plan_key), ["key"])
    )
    row_copies = ranked.selectExpr("row", "(copies + alike - rank) div alike AS copies")
    with_epoch = col("row").withField("epoch", col("epoch")).alias("row")
    return (
        row_copies.where("copies > 0")
        .selectExpr("row", "explode(sequence(1L, copies)) AS epoch")
        .select(with_epoch)
        .select("row.*")
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Choose how many of the ``counts`` documents of each size best approximate ``budget`` words.

    ``sizes`` must be positive and in descending order. Apart from a reserve, the budget is
    allocated proportionally, which preserves the source's length distribution and keeps the
    knapsack table small.
    """
    if not budget:
        return np.zeros_like(counts)
    bulk_budget = max(budget - max(_BUDGET_RESERVE, 2 * int(sizes[0])), 0)
    cum_targets = np.cumsum(sizes * counts) * (bulk_budget / (sizes @ counts))
    selected, allocated = np.zeros_like(counts), 0
    for i, (size, count, cum_target) in enumerate(
        zip(sizes.tolist(), counts.tolist(), cum_targets.tolist())
    ):
        selected[i] = min(count, (int(cum_target) - allocated) // size)
        allocated += int(selected[i]) * size
    return selected + _knapsack(sizes, counts - selected, budget - allocated, seed)


def _knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum by dynamic programming, breaking ties toward the smaller sum."""
    limit = 2 * budget
    bundles = []
    for size_idx, remaining in enumerate(np.minimum(counts, limit // sizes).tolist()):
        # Binary splitting: bundles of 1, 2, 4, ... documents can represent any count.
        quantity = 1
        while remaining:
            bundles.append((size_idx, min(quantity, remaining)))
            remaining = max(remaining - quantity, 0)
            quantity = 2 * quantity

    reachable = np.arange(limit + 1) == 0
    backpointers = np.zeros(limit + 1, np.int32)
    for bundle_idx in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        size_idx, quantity = bundles[bundle_idx]
        n_words = sizes[size_idx] * quantity
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        size_idx, quantity = bundles[backpointers[total]]
        selected[size_idx] += quantity
        total -= sizes[size_idx] * quantity
    return selected


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _join_and_rank(
    rows: DataFrame, copy_counts: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Join on ``key`` and add a per-key ``rank``, in a single shuffle except for ``hot_keys``."""
    is_hot = xxhash64("key").isin(hot_keys)
    rank = row_number().over(Window.partitionBy("key").orderBy("key"))
    non_hot_joined = (
        rows.where(~is_hot).join(copy_counts, "key").withColumn("rank", rank)
    )
    if not hot_keys:
        return non_hot_joined
    hot_rows = checkpoint_rows(rows.where(is_hot).select("*", corpus.serial()))
    hot_ranked = with_rank(hot_rows, keys=["key"], order=["serial"])
    hot_joined = hot_ranked.join(broadcast(copy_counts.where(is_hot)), "key")
    return non_hot_joined.unionByName(hot_joined.select(non_hot_joined.columns))


def _measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``identity``, ``serial`` and ``kind`` (a struct of source and size)."""
    count_words = corpus.chunked_udf(
        lambda texts: pa.array(Words(as_bytes(texts)).counts), "long"
    )
    source_and_size = struct(_source(), count_words(corpus.text()).alias("size")).alias(
        "kind"
    )
    return park(
        docs.select(corpus.identity(), corpus.serial(), source_and_size), "sizes"
    )


def _build_plan(
    doc_sizes: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Add the source target and copy count to each row from ``_measure_documents``."""
    histogram = park(
        doc_sizes.groupBy("kind").count().select("kind.*", "count"), "histogram"
    )

    def fit_source(sizes: pd.DataFrame, source: pd.DataFrame) -> pd.DataFrame:
        """Compute the per-size quotas for one source.

        A source of n words has fewer than sqrt(2n) distinct sizes, so each group is small.
        """
        source_size = int(source["source_size"].iloc[0])
        target = float(source["target"].iloc[0])
        epochs, remainder = divmod(round(target), max(source_size, 1))
        sizes = sizes.sort_values("size", ascending=False)
        nonempty = sizes[sizes["size"] > 0]
        extra = fit_budget(
            nonempty["size"].to_numpy(), nonempty["count"].to_numpy(), remainder, seed
        )
        return sizes[["source", "size"]].assign(
            source_size=source_size,
            target=target,
            epochs=epochs * (sizes["size"] > 0),
            extra=np.pad(extra, (0, len(sizes) - len(nonempty))),
        )

    targets = _compute_source_targets(histogram, weights, budget_share, max_epochs)
    fitted = (
        histogram.groupBy("source")
        .cogroup(targets.groupBy("source"))
        .applyInPandas(
            fit_source,
            "source string, size long, source_size long, target double, epochs long, extra long",
        )
    )
    quotas = fitted.withColumn("kind", struct("source", "size")).drop("source", "size")
    order = [xxhash64("identity", lit(seed)), "identity", "serial"]
    ranked = park(
        with_rank(doc_sizes, keys=["kind"], order=order).drop("serial"), "draws"
    )
    return salted_join(ranked, quotas, "kind").withColumn(
        "copies", expr("epochs + if(rank <= extra, 1, 0)")
    )


def _compute_source_targets(
    histogram: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    Uses water-filling: raise the words per unit of weight until no more sources reach capacity.
    """
    sizes = histogram.groupBy("source").agg(expr("sum(size * count) AS source_size"))
    sources = park(_with_weights(sizes, weights), "sources")
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level > capacity
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(28, 14)"))),
        ).first()
        next_level = (
            (budget_share * total - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, capacity))
        level = next_level


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_rank(sources, keys=[], order=[asc_nulls_last("source")])
    weight_array = lit([float(weight) for weight in weights])
    weight = weight_array[((col("rank") - 1) % len(weights)).cast("int")]
    return ranked.select(*sources.columns, weight.alias("weight"))
