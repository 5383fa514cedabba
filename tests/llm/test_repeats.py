"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crowdtone.llm import queries
from crowdtone.llm.dedup.repeats import (
    SubstringDedupConfig,
    decode_remaining_text,
    remove_duplicate_substrings,
)
from crowdtone.llm.dedup.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.comparison import collect_sorted_tuples
from tests.llm.samples import (
    HASH_COLLISION_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)


def brute_force_remove_repeats(rows, min_length=50):
    """Yield (doc_id, remaining bytes, removed spans, removed byte count) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in texts]
    min_rank = {}
    for rank, (_, text) in sorted(zip(ranks, texts), key=lambda pair: -pair[0]):
        min_rank.update(
            (text[i : i + min_length], rank) for i in range(len(text) - min_length + 1)
        )
    for rank, (doc_id, text) in zip(ranks, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if min_rank[text[i : i + min_length]] < rank:
                mask[i : i + min_length] = b"x" * min_length
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield doc_id, remaining, [
            match.span() for match in re.finditer(b"x+", mask)
        ], mask.count(b"x")


def assert_matches_brute_force(docs, rows, config):
    result = remove_duplicate_substrings(docs, config).collect()
    actual = [
        (r.doc_id, bytes(r.kept), list(map(tuple, r.spans)), r.n_removed)
        for r in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(rows, config.length), key=repr
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        bytes(300),
        b"\xff" * 200,
        b"ab" * 400,
        bytes(random.Random(0).choices(b"\0\1", k=45)) * 30,
        (generate_text(1, 80) * 3 + generate_text(2, 80)).encode(),
    ],
    ids=len,
)
def test_concatenated_buckets_form_suffix_array(text):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), size=64
    )
    suffix_array = [suffix for bucket in buckets for suffix in bucket]
    assert suffix_array == sorted(range(len(text)), key=lambda i: text[i:])


def test_corpus_deduplication_matches_brute_force(spark, data_dir, corpus):
    expected = brute_force_remove_repeats(
        [(row["doc_id"], row["text"]) for row in corpus]
    )
    assert collect_sorted_tuples(queries.duplicate_passages(spark, data_dir)) == sorted(
        (
            doc_id,
            len(remaining) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, remaining, spans, n_removed in expected
    )


@pytest.mark.parametrize("doc_id", [2, None])
def test_texts_with_same_id_do_not_share_removed_spans(spark, doc_id):
    rows = [
        (1, HASH_COLLISION_TEXTS[0]),
        *((doc_id, text) for text in HASH_COLLISION_TEXTS),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, SubstringDedupConfig())


def test_handles_edge_cases_and_min_length_boundary(spark):
    min_length_text = "".join(map(chr, range(48, 98)))
    other_text = generate_text(5, 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (-7, f"<{min_length_text}>"),
        (101, f"[{min_length_text}]"),
        (102, min_length_text[:49]),
        (103, min_length_text[:25]),
        (104, min_length_text[25:]),
        (105, other_text + other_text),
        (105, other_text + other_text),
        (105, f"{min_length_text} another text under the same id"),
        (None, f"no id {other_text}"),
        (106, "a" * 150_000),
    ]
    colliding_columns = {
        name: lit("x")
        for name in ("kept", "spans", "doc", "version", "anchor", "start")
    }
    docs = documents(spark, rows).withColumns(colliding_columns)
    assert_matches_brute_force(docs, rows, SubstringDedupConfig(waves=1))


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(waves=3, block_bytes=2_000),
        SubstringDedupConfig(waves=1, shard_bytes=100, block_bytes=150),
        SubstringDedupConfig(length=24, anchor_bytes=8, waves=1),
    ],
)
def test_skewed_and_split_anchors_match_brute_force(spark, many_partitions, search):
    phrase = "this one phrase is in every single document"
    rows = [
        (n, f"{generate_text(n % 150, 3)} {phrase} {generate_text(n % 7, 2)}")
        for n in range(700)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, search)


def test_removing_part_of_multibyte_character_leaves_valid_text(spark):
    docs = documents(spark, [(1, "x" * 50 + "é"), (2, "🦖\n漢 " + "x" * 50 + "è énd")])
    deduplicated_df = remove_duplicate_substrings(
        docs, SubstringDedupConfig(waves=1)
    ).withColumn("text", decode_remaining_text())
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "n_removed")[1] == (
        2,
        "🦖\n漢  énd",
        51,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_substrings(
            documents(spark, []), SubstringDedupConfig(waves=1)
        ).collect()
        == []
    )
