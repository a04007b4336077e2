"""Small synthetic test corpora generated from random syllables."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = """row key identity digest merit winner place found shard kind size copies count
label draw score fingerprint content_digest n_tokens rank group_size is_target a.b""".split()


def generate_text(seed: object, num_words: int, consonants: str = "bdgkmnprst") -> str:
    rng = Random(str(seed))
    syllables = [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def numbered(texts: Iterable[str | None], **shared_fields: object) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **shared_fields}
        for doc_id, text in enumerate(texts)
    ]


# Nulls, empty and unusual texts, a tie, duplicate rows and ids, and a text longer than a chunk.
EDGE_CASE_DOCS = [
    {"doc_id": -1, "text": None, "lang": "aa", "source": "a"},
    {"doc_id": -2, "text": "", "lang": None, "source": None},
    {"doc_id": -3, "text": " \t\n\v\f\r", "lang": "aa", "source": "empty"},
    {"doc_id": None, "text": generate_text("no id", 50), "lang": "aa", "source": "a"},
    {"doc_id": None, "text": None, "lang": None, "source": None},
    *[
        {
            "doc_id": -4,
            "text": generate_text("repeated", 40),
            "lang": "bb",
            "source": "b",
        }
    ]
    * 3,
    {"doc_id": -4, "text": generate_text("same id", 40), "lang": "bb", "source": None},
    {"doc_id": -5, "text": "É\x00é\x1c\x85\xa0  İ\N{GRINNING FACE} <s>", "source": "É"},
    {"doc_id": 2**63 - 1, "text": "one", "lang": "aa", "source": "b"},
    {
        "doc_id": -6,
        "text": f"{generate_text('long', 40_000)} {'x' * 2**22} {generate_text('end', 40)}",
    },
]


def make_docs_df(
    spark: SparkSession, rows: list[dict], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each of ``COLLIDING_COLUMN_NAMES``."""
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT))
    extra_columns = (lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    return docs.repartition(num_partitions).select("*", *extra_columns)


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``sorted_values``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
