"""Broadcast and salted join helpers for large or skewed inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are salted.
ROWS_PER_SALT = 20_000

# The list of salted keys is broadcast as two integers per key. Any key beyond this limit has at
# most 1 / MAX_SALTED_KEYS of all rows and is joined without salting.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 8_192


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``size_in_bytes`` is within the broadcast limit."""
    return broadcast(rows) if size_in_bytes <= MAX_BROADCAST_BYTES else rows


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup``, salting hot keys to reduce skew.

    ``lookup`` must have one row per key and may be as large as ``rows``. The salt is a hash of the
    row's contents, so aggregate identical rows first. Only the lookup rows for hot keys are
    replicated. Adaptive execution cannot handle this skew, since it does not split a join when one
    side comes directly from an aggregation on the join key.
    """
    key_hash = xxhash64(key).alias("_key_hash")
    hot_keys = broadcast(
        rows.groupBy(key_hash)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            "_key_hash", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_rows = (
        rows.select("*", key_hash)
        .join(hot_keys, "_key_hash", "left")
        .select(*rows.columns, pmod(xxhash64(*rows.columns), num_salts).alias("_salt"))
    )
    replicated_lookup = (
        lookup.select("*", key_hash)
        .join(hot_keys, "_key_hash", "left")
        .select(
            *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
