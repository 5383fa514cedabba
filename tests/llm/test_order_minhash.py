"""Test Order MinHash against a brute-force reference and check its sensitivity to edits."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from crowdtone.llm.dedup.order_minhash import (
    OrderMinHash,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def estimate_similarity(minhash, left, right):
    return (minhash.signature(left) == minhash.signature(right)).mean()


def iter_numbered_kmers(text, k):
    occurrences = Counter()
    for end in range(1, len(text) + 1):
        kmer = text[max(0, end - k) : end]
        occurrences[kmer] += 1
        yield kmer, occurrences[kmer]


def brute_force_similarity(minhash, left, right, trials=1_500):
    """Return the fraction of random permutations where both texts select the same k-mer tuple."""
    kmer_lists = [list(iter_numbered_kmers(text, minhash.k)) for text in (left, right)]
    rng, matches = random.Random(0), 0
    for _ in range(trials):
        rank = {kmer: rng.random() for kmers in kmer_lists for kmer in kmers}
        selected = [
            sorted(sorted(kmers, key=rank.get)[: minhash.picks], key=kmers.index)
            for kmers in kmer_lists
        ]
        matches += selected[0] == selected[1]
    return matches / trials


@pytest.mark.parametrize(
    "one, other",
    [
        (generate_text(1, 30), generate_text(1, 22) + generate_text(2, 8)),
        (
            generate_text(1, 15) + generate_text(2, 15),
            generate_text(2, 15) + generate_text(1, 15),
        ),
        ("abc" * 60, "abc" * 30),
    ],
    ids=["edited", "swapped", "repeated"],
)
@pytest.mark.parametrize("picks", [1, 2, 3])
def test_similarity_matches_collision_probability(one, other, picks):
    minhash = OrderMinHash(k=5, picks=picks, entries=2_048)
    expected = brute_force_similarity(minhash, one, other)
    assert estimate_similarity(minhash, one, other) == pytest.approx(expected, abs=0.06)


def test_repeated_kmers_are_distinguished_by_occurrence_number():
    texts = ["abcabcabcab", "xabcab"]
    hashes = np.concatenate(
        [OrderMinHash(k=3).numbered_kmers(text) for text in texts]
    ).tolist()
    kmers = [kmer for text in texts for kmer in iter_numbered_kmers(text, 3)]
    assert [hashes.index(value) for value in hashes] == [
        kmers.index(kmer) for kmer in kmers
    ]


def test_long_text_similarity_decreases_with_edit_size_at_either_end():
    text = generate_text(1, 20_000)
    filler = generate_text(2, 20_000).upper()
    minhash = OrderMinHash(entries=256)
    for edit in (
        lambda n: filler[:n] + text[n:],
        lambda n: text[: len(text) - n] + filler[:n],
    ):
        similarities = [
            estimate_similarity(minhash, text, edit(size))
            for size in (0, 5_000, 40_000, 100_000)
        ]
        assert (
            similarities[0] == 1 > similarities[1] > similarities[2] > similarities[3]
        )


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, None)]
    docs = documents(spark, rows).withColumns(
        {"other": lit("one"), "near_other": lit("x")}
    )
    fingerprints_df = fingerprint_texts(docs, ["other"])
    stored_similarity = fingerprint_similarity(
        col("fingerprint"), col("other_fingerprint")
    )
    result = fingerprints_df.withColumn("stored", stored_similarity).collect()
    assert len(result) == len(rows)
    assert len({row.fingerprint for row in result}) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )
    for row in result:
        assert (
            row.fingerprint == OrderMinHash().signature(row.text or "").tobytes().hex()
        )
        assert row.near_other == row.stored == (row.text == "one")


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []
