"""Skew-aware exact deduplication that resolves the largest duplicate groups without shuffling them.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group keeps the row with the most code points, breaking ties by the lowest ``doc_id``,
nulls last. If rows still tie, as identical rows do, exactly one is kept.

Misra-Gries summaries identify candidate heavy hitters among the digests. Their groups are counted
exactly and the row to keep for each is broadcast, so their rows are resolved map-side. Every other
group has at most ``1 / (counters + 1)`` of the rows and goes through a regular shuffle.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    length,
    lower,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from editlens.llm import corpus
from editlens.runtime import park

MAX_COUNTERS = 10_000


def mark_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts of any length are read once and never shuffled. Empty input returns no rows.
    """
    digests = _digests(docs)
    joined = digests.join(broadcast(heavy_groups(digests, counters)), "digest", "left")
    by_digest = Window.partitionBy("digest")
    heavy = joined.where("winner IS NOT NULL")
    light = joined.where("winner IS NULL").withColumns(
        {
            "group_size": count("*").over(by_digest),
            "winner": F.min("claim").over(by_digest),
        }
    )
    return heavy.unionByName(light).select(
        col("claim.merit.identity.doc_id"),
        col("winner.merit.identity.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group and preserving all columns."""
    heavy_hitters = broadcast(heavy_groups(_digests(docs), counters))
    candidates = (
        docs.select(struct("*").alias("row"), _digest(), _keep_priority())
        .join(heavy_hitters, "digest", "left")
        .where("winner IS NULL OR merit = winner.merit")
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("merit"))
    return candidates.withColumn("place", row_number).where("place = 1").select("row.*")


def heavy_groups(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``group_size`` and ``winner`` (the minimum ``claim``) per heavy hitter.

    A digest is a heavy hitter if it is duplicated and accounts for more than ``1 / (counters + 1)``
    of the rows, so there are at most ``counters`` of them.
    """

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = misra_gries((batch["digest"] for batch in batches), counters)
        yield pd.DataFrame({"digest": summary.index, "at_least": summary.to_numpy()})

    candidates = (
        digests.select("digest")
        .mapInPandas(summarise_partition, "digest binary, at_least long")
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .orderBy(desc("at_least"), "digest")
        .limit(counters)
    )
    verified = (
        digests.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.min("claim").alias("winner"))
        .where(col("group_size") > max(1, digests.count() // (counters + 1)))
    )
    return park(verified, "heavy-groups")


def misra_gries(batches: Iterable[pd.Series], counters: int) -> pd.Series:
    """Estimate value counts with a Misra-Gries summary of at most ``counters`` entries.

    Each estimate undercounts by at most ``1 / (counters + 1)`` of the total number of values.
    Values are merged one batch at a time (Agarwal et al., "Mergeable Summaries", 2012).
    """
    summary = pd.Series(index=pd.Index([], dtype=object), dtype="int64")
    for batch in batches:
        summary = (
            pd.concat([summary, batch.value_counts()])
            .groupby(level=0, sort=False)
            .sum()
        )
        if len(summary) > counters:
            summary -= summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > 0]
    return summary


def _digest() -> Column:
    normalized = regexp_replace(corpus.text(), r"[\x20\x09-\x0D]", "")
    return unhex(sha2(normalized, 256)).alias("digest")


def _keep_priority() -> Column:
    """Build the ``merit`` sort key. The row with the lowest value in each group is kept."""
    return struct((-length(corpus.text())).alias("shortness"), corpus.identity()).alias(
        "merit"
    )


def _digests(docs: DataFrame) -> DataFrame:
    """Compute each row's ``digest`` and ``claim``, a sort key made unique by a serial number."""
    sort_key = struct(_keep_priority(), corpus.serial())
    return park(docs.select(_digest(), sort_key.alias("claim")), "digests")
