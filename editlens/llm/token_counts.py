"""Token counting with a persistent cache, so each distinct text is encoded once per tokenizer.

The cache is a Parquet directory keyed by content digest and tokenizer digest. It is append-only
and deduplicated on read, so an interrupted run is safe to retry.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from editlens.llm import corpus
from editlens.llm.corpus import chunks
from editlens.operators.joins import MAX_BROADCAST_BYTES, salted_join
from editlens.runtime import park
from editlens.sources.files import Folder

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"

_LIBRARY_BY_SUFFIX = {".model": "sentencepiece", ".json": "tokenizers"}
_ENCODE_BATCH_BYTES = 2**19

# A hash takes about 64 bytes in a broadcast table.
_MAX_BROADCAST_MISSES = MAX_BROADCAST_BYTES // 64


class Tokenizer(NamedTuple):
    """A vocabulary file's contents and the library that loads it, serialised with each task."""

    library: str
    definition: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Read a ``.model`` or ``.json`` file in ``folder``, which defaults to TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{name} is neither a .model nor a .json tokenizer")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest of the vocabulary and the library name and version."""
        version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(version.encode() + self.definition).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a function that counts tokens without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda texts: [len(processor.encode(text)) for text in texts]
        encoder = tokenizers.Tokenizer.from_buffer(self.definition)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda texts: [
            len(encoder.encode(text, add_special_tokens=False)) for text in texts
        ]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, caching new counts.

    The only normalisation is treating null as empty, since anything else could change the count.
    Texts are never truncated. Null ids and duplicate rows are preserved, and empty input gives
    empty output. When all counts are cached, texts are scanned once and never shuffled.
    """
    spark = docs.sparkSession
    version = tokenizer.digest()
    n_bytes = octet_length(corpus.text()).cast("long").alias("n_bytes")
    keys = park(
        docs.select(corpus.doc_id(), corpus.serial(), n_bytes, _content_digest()),
        "keys",
    )
    digests = keys.select("content_digest").distinct()
    cached = _read_cached_counts(spark, cache_dir, version)
    misses = park(digests.join(cached, "content_digest", "anti"), "misses")

    if n_misses := misses.count():
        broadcast_misses = n_misses <= min(_MAX_BROADCAST_MISSES, keys.count() // 2)
        counts = _compute_token_counts(
            _distinct_uncached_texts(docs, misses, broadcast_misses), tokenizer
        )
        new_entries = counts.withColumn("tokenizer_digest", lit(version))
        new_entries.write.mode("append").partitionBy("tokenizer_digest").parquet(
            cache_dir
        )

    joined = salted_join(
        keys, _read_cached_counts(spark, cache_dir, version), "content_digest", "left"
    )
    return joined.select("doc_id", "n_bytes", "n_tokens")


def _content_digest() -> Column:
    return unhex(sha2(corpus.text(), 256)).alias("content_digest")


def _read_cached_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    paths = [cache_dir] if Folder(spark, cache_dir).exists() else []
    cache = spark.read.schema(CACHE_SCHEMA).parquet(*paths)
    entries = cache.filter(col("tokenizer_digest") == version)
    return entries.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))


def _distinct_uncached_texts(
    docs: DataFrame, misses: DataFrame, broadcast_misses: bool
) -> DataFrame:
    """Return one text per cache miss, deduplicating map-side before the shuffle.

    With ``broadcast_misses``, cached texts are also filtered out before the shuffle.
    """
    texts = docs.select(_content_digest(), corpus.text())
    if broadcast_misses:
        short_hash = xxhash64("content_digest")
        miss_hashes = broadcast(misses.select(short_hash.alias("wanted")))
        texts = texts.join(miss_hashes, short_hash == col("wanted"), "semi")
    # Use an inner join, since Spark would push a semi join below the deduplication.
    return texts.dropDuplicates(["content_digest"]).join(misses, "content_digest")


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for chunk in chunks(batches, _ENCODE_BATCH_BYTES):
            counter = counter or tokenizer.counter()
            n_tokens = pa.array(counter(chunk["text"].to_pylist()), pa.int64())
            yield pa.record_batch(
                {"content_digest": chunk["content_digest"], "n_tokens": n_tokens}
            )

    return texts.mapInArrow(encode, "content_digest binary, n_tokens long")
