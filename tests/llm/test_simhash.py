from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from editlens.llm import simhash
from tests.builders import sorted_values, values
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_nulls_last,
    numbered,
    generate_text,
    split,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = split((text or "").encode().lower().decode())
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_components(fingerprints, edges)


def make_near_duplicate_chain():
    """Build documents from successive one-word edits, so distant versions match only transitively."""
    words = generate_text("drift", 400).split()
    texts = []
    for step in range(40):
        words[10 * step] = f"w{step}"
        texts.append(" ".join(words))
    Random(1).shuffle(texts)
    return numbered(
        [
            *texts,
            texts[0].upper(),
            "two words",
            *(generate_text(n, 80) for n in range(20)),
        ]
    )


def test_grouping_and_dedup_match_brute_force(spark):
    rows = make_near_duplicate_chain() + EDGE_CASE_DOCS
    doc_fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in rows
    ]
    groups = brute_force_groups([fp for _, fp in doc_fingerprints], 3)
    assert max(map(len, groups.values())) > 5
    min_id_by_group = {
        group: min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups.values()
    }
    docs_df = make_docs_df(spark, rows)
    expected = sort_nulls_last(
        (doc_id, fp, min_id_by_group[groups[fp]]) for doc_id, fp in doc_fingerprints
    )
    assert sorted_values(simhash.find_near_duplicate_groups(docs_df)) == expected

    deduped_df = simhash.drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(values(deduped_df, "doc_id")) == Counter(min_id_by_group.values())


@pytest.mark.parametrize(
    ("distance", "block"), [(3, 4096), (3, 3), (1, 5), (6, 5), (7, 50)]
)
def test_connected_components_match_brute_force_in_dense_shards(spark, distance, block):
    rng, fingerprints = Random(distance), set()
    for cluster_size in (300, *[2] * 150):
        base_fingerprint = rng.getrandbits(64)
        fingerprints.add(to_signed_int64(base_fingerprint))
        for _ in range(cluster_size - 1):
            # Bit flips in different bytes are the worst case for the count filter.
            byte_indices = rng.sample(range(8), rng.choice([distance, distance + 1]))
            flip_mask = sum(1 << 8 * i + rng.randrange(8) for i in byte_indices)
            fingerprints.add(to_signed_int64(base_fingerprint ^ flip_mask))
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = values(simhash.links(fingerprints_df, distance, block))
    assert find_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(xxhash64(lit("a É c"))).first()[0]
    assert simhash.fingerprint("A\tÉ\n c".encode()) == expected


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
