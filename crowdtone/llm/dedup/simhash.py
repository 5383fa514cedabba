"""SimHash near-duplicate detection: fingerprinting, candidate matching and clustering."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, explode, expr, lit, struct, transform

from crowdtone.llm.batches import (
    WORD_BYTES,
    batch_by_length,
    find_runs,
    flatten,
    sizes_to_offsets,
    substrings,
)
from crowdtone.llm.frames import text_udf, whole_text
from crowdtone.operators.graph import connected_components
from crowdtone.operators.hot_keys import join_skewed_groups
from crowdtone.operators.ordering import first_per_key
from crowdtone.session import materialize_as_table

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_COMPARISONS_PER_BATCH = 2**18


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        bucket_size: Buckets with more fingerprints are split further. Does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive, and max_distance not negative"
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "bucket_size must be at least 2 to the power of max_distance"
            )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text column, as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace and ASCII letters are lowercased. A text shorter than `shingle_words` forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    return text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def cluster_near_duplicates(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Clusters are transitive, and no match is lost regardless of the number of duplicates. Null text
    is treated as empty and matched normally. Duplicate rows are preserved. Rows with a null id are
    excluded from clustering and get a null `component_id`. Only `doc_id` and `text` are read. Tied
    fingerprint bits are 0, there is no text length limit, and empty input produces empty output.
    """
    simhash_col = fingerprint(whole_text(), settings.shingle_words)
    fingerprints = materialize_as_table(
        docs.select("doc_id", simhash_col.alias("fingerprint"))
    )
    distinct_fingerprints = materialize_as_table(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(expr("min(doc_id) AS node"), expr("count(*) AS copies"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints.drop("copies"), settings)
    )
    clusters = materialize_as_table(
        distinct_fingerprints.join(components, "node", "left")
        .filter("copies > 1 OR component < node")
        .selectExpr("fingerprint", "copies", "coalesce(component, node) AS component")
    )
    return join_skewed_groups(
        fingerprints, clusters, "fingerprint", "copies"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, coalesce(component, doc_id)) AS component_id",
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest `doc_id`.

    All columns are preserved. Rows with a null id are dropped.
    """
    canonical_ids = (
        cluster_near_duplicates(docs, settings)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return first_per_key(canonical_docs, "doc_id", "xxhash64(row.text)").select("row.*")


def find_near_duplicate_edges(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect all nodes with matching fingerprints.

    The input must have one `node` per distinct `fingerprint`. The bits are split into
    `max_distance + 1` blocks, so any matching pair agrees on at least one block and can be found
    by bucketing on block values. Oversized buckets are split recursively on the bits that still
    vary within them, which bounds bucket size without dropping candidates.
    """
    num_blocks = settings.max_distance + 1
    pending = fingerprints.select(
        "node",
        "fingerprint",
        expr("0L AS bucket"),
        _build_block_masks(lit(-1), num_blocks),
    )
    verify_edges = partial(_verify_candidate_edges, settings.max_distance)
    node_type = fingerprints.schema["node"].dataType.simpleString()
    candidate_dfs = []
    while True:
        members = pending.select("*", explode("masks").alias("mask")).selectExpr(
            "node",
            "fingerprint",
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
        )
        oversized_buckets = materialize_as_table(
            members.groupBy("bucket")
            .agg(
                expr("count(*) AS size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(f"size > {settings.bucket_size}")
            .select("bucket", "size", _build_block_masks(col("varying"), num_blocks))
        )
        all_buckets_fit = oversized_buckets.isEmpty()
        if not all_buckets_fit:
            members = materialize_as_table(
                join_skewed_groups(members, oversized_buckets, "bucket", "size")
            )
            pending = members.filter("size IS NOT NULL")
            members = members.filter("size IS NULL")
        buckets = members.repartition("bucket").groupBy("bucket")
        bucket_members = buckets.agg(
            expr("collect_list(struct(node, fingerprint)) AS members")
        )
        candidate_dfs.append(
            bucket_members.filter("size(members) > 1").select("members")
        )
        if all_buckets_fit:
            return reduce(DataFrame.union, candidate_dfs).mapInArrow(
                verify_edges, f"a {node_type}, b {node_type}"
            )


def _build_block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits round-robin across `num_blocks` bitmasks, returned as `masks`."""
    single_bit_masks = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return aggregate(block_bits, expr("0L"), lambda acc, bit: acc.bitwiseOR(bit))

    return transform(expr(f"sequence(0, {num_blocks - 1})"), build_mask).alias("masks")


def _verify_candidate_edges(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances per bucket and yield at most one edge per member, not all pairs."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node")
        fingerprints = members.field("fingerprint").to_numpy().view("u8")
        offsets = sizes_to_offsets(pc.list_value_length(batch["members"]).to_numpy())
        roots = np.arange(len(members))
        for _, buckets in batch_by_length(offsets, _COMPARISONS_PER_BATCH):
            num_chunks = -(-buckets.size * buckets.shape[1] // _COMPARISONS_PER_BATCH)
            for indices in np.array_split(buckets, min(num_chunks, len(buckets))):
                pair_distances = np.bitwise_count(
                    fingerprints[indices[:, None]] ^ fingerprints[indices[..., None]]
                )
                bucket, left, right = np.nonzero(np.triu(pair_distances <= distance, 1))
                _union_components(roots, indices[bucket, left], indices[bucket, right])
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            {"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])}
        )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Update `roots` in place to map each edge endpoint to its component's minimum index."""
    endpoints = np.concatenate([src, dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots, endpoints, np.tile(roots[np.minimum(roots[src], roots[dst])], 2)
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    data, offsets = flatten(pc.ascii_lower(texts))
    words = find_runs(WORD_BYTES[data], offsets)
    # Normalize to one space after each word so every shingle is a contiguous byte range.
    normalized, word_offsets = flatten(
        substrings(np.append(data, data[:1]), words.starts, words.ends + 1)
    )
    normalized = normalized.copy()
    normalized[word_offsets[1:] - 1] = ord(" ")

    text_bounds = np.searchsorted(words.starts, offsets)
    first_word = np.arange(len(words.rows))
    text_end = text_bounds[words.rows + 1]
    first_word = first_word[
        (first_word + shingle_words <= text_end)
        | (first_word == text_bounds[words.rows])
    ]
    ends = (
        word_offsets[np.minimum(first_word + shingle_words, text_end[first_word])] - 1
    )
    starts = word_offsets[first_word]
    rows = words.rows[first_word]

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(rows), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = substrings(normalized, starts[batch], ends[batch]).to_numpy(
            zero_copy_only=False
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8"
        )
        # Widen each bit to a 16-bit lane so one 64-bit addition updates four counters.
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        row_starts = np.flatnonzero(np.diff(rows[batch], prepend=-1))
        sums = np.add.reduceat(bits.view(np.uint64).reshape(-1, 16), row_starts)
        bit_counts[rows[batch][row_starts]] += sums.view(np.uint16)
    majority = 2 * bit_counts > np.bincount(rows, minlength=len(texts))[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
