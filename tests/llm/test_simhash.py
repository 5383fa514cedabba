"""Test SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from crowdtone.llm import queries
from crowdtone.llm.dedup.simhash import (
    SimHash,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, split_words


def simhash(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_corpus_clusters_match_brute_force(spark, data_dir, corpus):
    fingerprints = {row["doc_id"]: simhash(row["text"]) for row in corpus}
    clusters = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert collect_sorted_tuples(queries.near_duplicates(spark, data_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_handles_edge_cases_duplicates_and_long_texts(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "TWO\twords",
                generate_text(3, 70_000),
                generate_text(3, 69_990),
            ]
        )
    )
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    clusters = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    docs = documents(spark, [*rows, rows[4], (None, "one")]).withColumn(
        "fingerprint", lit("x")
    )
    actual = [
        (doc_id, bits % 2**64, cluster_id)
        for doc_id, bits, cluster_id in collect_sorted_tuples(
            cluster_near_duplicates(docs)
        )
    ]
    expected = [
        (doc_id, fingerprints[doc_id], clusters[doc_id])
        for doc_id in sorted([*fingerprints, 4])
    ]
    assert actual == [*expected, (None, simhash("one"), None)]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(set(clusters.values()))
    ]


@pytest.mark.parametrize(
    "settings", [SimHash(), SimHash(bucket_size=40), SimHash(3, 1, 30)]
)
def test_skewed_buckets_preserve_connected_components(spark, many_partitions, settings):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    neighbors = {
        center ^ sum(1 << b for b in rng.sample(range(0, 64, 3), 5)) for _ in range(400)
    }
    for _ in range(60):
        chain.append(
            chain[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = dict(enumerate({*neighbors, *chain}))
    signed_rows = [
        (node, (bits + 2**63) % 2**64 - 2**63) for node, bits in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(signed_rows, "node long, fingerprint long")
    edges = collect_sorted_tuples(find_near_duplicate_edges(fingerprints_df, settings))
    expected = find_near_duplicate_pairs(fingerprints, settings.max_distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
