"""Exact substring deduplication: remove passages that already occur in an earlier document.

This needs no corpus-wide suffix array, because only suffixes with a common prefix have to be
co-located. The *anchor* of a suffix is its minimizer: the minimum hash over the short substrings in
its first `length` bytes. Suffixes that share those bytes therefore have the same anchor. Adjacent
suffixes usually share an anchor too, and are shuffled together as one *segment* of text. Spark
partitions the segments by anchor into *shards*, and each task builds a suffix array for one
size-bounded *block* of segments at a time.

An anchor with too much data for one block is split across several. Its suffixes that have no
earlier match within their own block remain *unresolved*, and are searched again with longer anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    decode,
    desc,
    encode,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    try_validate_utf8,
    xxhash64,
)

from crowdtone.llm.batches import (
    find_runs,
    flatten,
    sizes_to_offsets,
    row_slices,
    splitmix64_finalize,
    substrings,
    unflatten,
    uint64_view,
)
from crowdtone.llm.dedup.suffix_array import SuffixSorter
from crowdtone.llm.frames import temp_column_name, with_fields
from crowdtone.operators.hot_keys import with_group_aggregates
from crowdtone.session import materialize_as_table, overridden, get_shuffle_partitions

# A task's segments for one shard are shuffled as a single row of packed headers and bytes.
_PACKET_SCHEMA = "shard int, heads binary, bytes binary"
_HEADER_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("anchor", "<i4"),
    ]
)
# A confirmed duplicate span or, if `bytes` is set, an unresolved span whose suffixes may have
# matches in other blocks.
_MATCH_SCHEMA = "doc long, version long, start int, end int, bytes binary"
_RESULT_SCHEMA = "kept binary, spans array<struct<start:int,end:int>>, n_removed long"

# Number of suffixes per anchor computation chunk, and maximum number of suffixes per segment.
_CHUNK_SIZE = 2**16
_SEGMENT_SUFFIXES = 2**12
_PACK_BATCH_BYTES = 16 * 2**20

# Sentinel anchor for segments that were salted across several shards because their anchor is skewed.
_SCATTERED_ANCHOR = 0

# Sample one in this many documents to detect skewed anchors. This only affects load balancing.
_PREVIEW_SIZE = 64
_MAX_SKEWED_ANCHORS = 100_000

# Byte-level pattern matching complete UTF-8 characters.
_UTF8_CHARS_PATTERN = r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"

_WAVE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate size (`length`, in bytes) and tuning options for the search.

    Only `length` affects the result. Longer anchors shuffle more text, but fewer unrelated
    suffixes share one. Anchors are processed in sequential `waves`, and only one wave's shuffle
    data is on disk at a time. A task buffers about twice `shard_bytes` of segments, and needs about
    50 times `block_bytes` of memory to sort them.
    """

    length: int = 50
    anchor_bytes: int = 20
    waves: int = 2
    shard_bytes: int = 16 * 2**20
    block_bytes: int = 2**19

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.length:
            raise ValueError("anchor_bytes must be between 8 and length")
        if min(self.waves, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("waves, shard_bytes and block_bytes must be positive")


def remove_duplicate_substrings(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every substring of `search.length` bytes that also occurs under a smaller `doc_id`.

    Adds `spans`, the maximal removed ranges as byte offsets into the UTF-8 `text`; `n_removed`,
    their total length; and `kept`, the remaining bytes. Substrings are matched against the original
    input and never cross document boundaries. A span may split a multi-byte character;
    `decode_remaining_text` drops the partial bytes.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other and
    each get a result, and null ids sort last. Other columns pass through unless an output column
    has the same name. There is no limit on text length, and empty input produces empty output.
    """
    text = coalesce(col("text"), lit("")).cast("binary")
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    id_cols = [doc_id.alias("doc"), xxhash64(text).alias("version")]
    join_key = temp_column_name()
    spans_col = temp_column_name()
    spans = (
        _find_duplicate_spans(
            docs.select(*id_cols, expr("0 AS start"), text.alias("bytes")), search
        )
        .repartition(struct("doc", "version"))
        .groupBy(struct("doc", "version").alias(join_key))
        .agg(
            expr("collect_set(shiftleft(bigint(end - start), 32) + start)").alias(
                spans_col
            )
        )
    )
    joined = docs.join(spans, struct(*id_cols) == col(join_key), "left")
    remove_udf = arrow_udf(_remove_spans, f"struct<{_RESULT_SCHEMA}>")
    return with_fields(joined, remove_udf(text, coalesce(spans_col, array()))).drop(
        join_key, spans_col
    )


def decode_remaining_text(col_name: str = "kept") -> Column:
    """Decode the remaining bytes as UTF-8, dropping partial characters left by span removal."""
    latin1 = decode(col_name, "ISO-8859-1")
    cleaned = encode(
        regexp_replace(latin1, f"({_UTF8_CHARS_PATTERN})|(?s:.)", "$1"), "ISO-8859-1"
    )
    return coalesce(try_validate_utf8(col_name), make_valid_utf8(cleaned))


def _find_duplicate_spans(texts: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the bytes to remove."""
    retry_config = replace(
        search, anchor_bytes=(search.anchor_bytes + search.length) // 2, waves=1
    )
    duplicates = []
    for config in (search, retry_config):
        matches = _find_matches(texts, config)
        duplicates.append(matches.filter("bytes IS NULL").drop("bytes"))
        texts = matches.filter("bytes IS NOT NULL")
        if texts.isEmpty():
            break
    else:
        duplicates.append(_resolve_candidates(texts, search.length))
    return reduce(DataFrame.union, duplicates)


def _find_matches(texts: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    """Return the duplicate and unresolved spans in `texts`.

    Each input row holds the `bytes` at offset `start` in its document.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    shards, skewed = _plan_shards(texts, search, num_partitions)
    wave_results = []
    with overridden(texts.sparkSession, _WAVE_SPARK_CONF):
        for wave in range(search.waves):
            packets = texts.mapInArrow(
                partial(_build_packets, search, wave, shards, skewed), _PACKET_SCHEMA
            )
            by_shard = packets.repartitionById(
                num_partitions, "shard"
            ).sortWithinPartitions("shard")
            matches = by_shard.mapInArrow(
                partial(_search_shards, search), _MATCH_SCHEMA
            )
            wave_results.append(materialize_as_table(matches))
    return reduce(DataFrame.union, wave_results)


def _resolve_candidates(spans: DataFrame, length: int) -> DataFrame:
    """Resolve the remaining spans suffix by suffix. This is expensive but needs no anchors."""
    exploded = spans.selectExpr(
        "*", f"explode(sequence(0, end - start - {length})) AS skip"
    )
    suffixes = exploded.selectExpr(
        "doc",
        "version",
        "start + skip AS start",
        f"substring(bytes, skip + 1, {length}) AS prefix",
    )
    ranked = with_group_aggregates(
        suffixes, "prefix", "doc, start", earliest=("min", "doc")
    )
    return ranked.filter("doc > earliest").selectExpr(
        "doc", "version", "start", f"start + {length}"
    )


def _plan_shards(
    texts: DataFrame, search: SubstringDedupConfig, num_partitions: int
) -> tuple[int, pa.Table]:
    """Return the number of shards per wave and a table of the most skewed anchors.

    An `anchor` is skewed if it would fill more than half a shard. `shares` is its number of salt
    buckets.
    """
    # A segment has about half as many suffixes as there are positions in the minimizer window.
    expansion_factor = 1 + 2 * search.length / (search.length - search.anchor_bytes + 2)
    (text_bytes,) = texts.selectExpr("coalesce(sum(length(bytes)), 0)").first()
    wave_bytes = expansion_factor * text_bytes / search.waves
    shards = num_partitions * (
        int(wave_bytes / search.shard_bytes / num_partitions) + 1
    )
    sample = texts.filter(f"pmod(xxhash64(doc, version), {_PREVIEW_SIZE}) = 0")
    shard_capacity = max(
        wave_bytes / shards, min(search.shard_bytes, search.block_bytes)
    )
    skewed = (
        sample.mapInArrow(partial(_anchor_sizes, search), "anchor long, size long")
        .groupBy("anchor")
        .agg(expr(f"sum(size) * {_PREVIEW_SIZE} / {shard_capacity}D AS load"))
        .filter("load > 0.5")
    )
    most_skewed = skewed.orderBy(desc("load")).limit(_MAX_SKEWED_ANCHORS)
    return (
        shards,
        most_skewed.selectExpr("anchor", "ceil(16 * load) AS shares").toArrow(),
    )


def _anchor_sizes(
    search: SubstringDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        segments.select(["anchor", "size"])
        for segments in _split_segments(search, None, batches)
    )


def _build_packets(
    search: SubstringDedupConfig,
    wave: int,
    shards: int,
    crowded: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split texts into one wave's segments and pack them by shard, salting `crowded` anchors."""
    buffer, buffered_bytes = [], 0
    for segments in _split_segments(search, wave, batches):
        buffer.append(segments)
        buffered_bytes += segments["bytes"].nbytes
        if buffered_bytes >= _PACK_BATCH_BYTES:
            yield _pack_segments(pa.concat_batches(buffer), shards, crowded)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _pack_segments(pa.concat_batches(buffer), shards, crowded)


def _pack_segments(
    segments: pa.RecordBatch, shards: int, crowded: pa.Table
) -> pa.RecordBatch:
    headers = np.rec.fromarrays(
        [segments[name].to_numpy() for name in _HEADER_DTYPE.names], _HEADER_DTYPE
    )
    shard_keys = segments["anchor"].to_numpy().copy()
    skew_indices = pc.index_in(segments["anchor"], crowded["anchor"])
    skewed = np.flatnonzero(skew_indices.is_valid())
    headers.anchor |= 1
    headers.anchor[skewed] = _SCATTERED_ANCHOR
    # The salt depends only on the document, so a retried task sends every suffix to the same shard.
    salts = splitmix64_finalize(
        headers.doc[skewed] << 32 ^ headers.version[skewed]
    ).view(np.int64)
    shard_keys[skewed] += (
        salts % crowded["shares"].take(skew_indices.drop_null()).to_numpy()
    )
    shard_ids = (splitmix64_finalize(shard_keys) % shards).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    bounds = np.flatnonzero(np.diff(shard_ids[order], prepend=-1, append=-2))
    data, offsets = flatten(segments["bytes"].take(order))
    packed_headers = unflatten(
        headers.take(order).view(np.uint8), bounds * _HEADER_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "shard": shard_ids[order[bounds[:-1]]],
            "heads": packed_headers.cast(pa.binary()),
            "bytes": unflatten(data, offsets[bounds]).cast(pa.binary()),
        }
    )


def _split_segments(
    search: SubstringDedupConfig, wave: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments for the given wave, or for all waves if `wave` is None."""
    overlap = search.length - 1
    for batch in batches:
        data, offsets = flatten(batch["bytes"])
        # A segment also ends at its document's last suffix of at least `search.length` bytes.
        edges = np.union1d(offsets, offsets - overlap)
        for start in range(0, len(data) - overlap, _CHUNK_SIZE):
            anchors = _compute_anchors(
                data[start : start + _CHUNK_SIZE + overlap], search
            )
            boundary = np.ones(len(anchors) + 1, bool)
            boundary[1:-1] = anchors[1:] != anchors[:-1]
            boundary[::_SEGMENT_SUFFIXES] = True
            boundary[
                edges[slice(*edges.searchsorted([start, start + len(anchors)]))] - start
            ] = True
            bounds = np.flatnonzero(boundary)
            anchors = splitmix64_finalize(anchors[bounds[:-1]]).view(np.int64)
            starts, ends = bounds[:-1] + start, bounds[1:] + start + overlap
            rows = np.searchsorted(offsets, starts, "right") - 1
            mask = ends <= offsets[rows + 1]
            if wave is not None:
                mask &= anchors % search.waves == wave
            anchors, starts, ends, rows = (
                a[mask] for a in (anchors, starts, ends, rows)
            )
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "doc": batch["doc"].to_numpy()[rows],
                    "version": batch["version"].to_numpy()[rows],
                    "start": batch["start"].to_numpy()[rows] + starts - offsets[rows],
                    "size": ends - starts,
                    "bytes": substrings(data, starts, ends),
                }
            )


def _compute_anchors(data: np.ndarray, search: SubstringDedupConfig) -> np.ndarray:
    """Return the anchor (minimizer) of every suffix of at least `search.length` bytes."""
    words = uint64_view(data, "<").copy()
    count = len(data) - search.anchor_bytes + 1
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, search.anchor_bytes - 8, 8), search.anchor_bytes - 8):
        hashes ^= words[offset : offset + count]
        hashes *= 0x9E3779B97F4A7C15
    covered = 1
    window_size = search.length - search.anchor_bytes + 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _search_shards(
    search: SubstringDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search packets for duplicates one block at a time. Input must be sorted by shard."""
    for _, chunks in groupby(_unpack_packets(batches), key=itemgetter(0)):
        for headers, segments, split_anchors in _buffer_shard(
            map(itemgetter(1, 2), chunks), search.shard_bytes
        ):
            for rows, incomplete in _split_blocks(
                headers, split_anchors, search.block_bytes
            ):
                block = headers.take(rows), segments.take(rows)
                yield from _search_block(*block, incomplete, search.length)


def _unpack_packets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
        ):
            headers, data = (
                flatten(batch[column][start:end])[0] for column in ("heads", "bytes")
            )
            headers = headers.view(_HEADER_DTYPE)
            yield shard_ids[start], headers, unflatten(
                data, sizes_to_offsets(headers["size"])
            )


def _buffer_shard(
    chunks: Iterator[tuple[np.ndarray, pa.Array]], target_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Buffer a shard and yield its headers, its segments and the anchors that are incomplete.

    If the buffer exceeds twice `target_bytes`, the anchors with the most data are flushed early.
    """

    def concat_buffer() -> tuple[np.ndarray, pa.Array]:
        headers, segments = zip(*buffer)
        return np.concatenate(headers), pa.concat_arrays(segments)

    buffer, buffered_bytes, split_anchors = [], 0, np.array([_SCATTERED_ANCHOR])
    for chunk in chunks:
        if buffered_bytes > 2 * target_bytes:
            headers, segments = concat_buffer()
            anchors, anchor_indices = np.unique(headers["anchor"], return_inverse=True)
            sizes = np.bincount(anchor_indices, headers["size"])
            order = np.argsort(sizes)
            split_anchors = np.union1d(
                split_anchors, anchors[order[np.cumsum(sizes[order]) > target_bytes]]
            )
            flush_mask = np.isin(headers["anchor"], split_anchors)
            yield headers[flush_mask], segments.filter(flush_mask), split_anchors
            buffer = [(headers[~flush_mask], segments.filter(~flush_mask))]
            buffered_bytes = headers["size"][~flush_mask].sum()
        buffer.append(chunk)
        buffered_bytes += chunk[0]["size"].sum()
    yield *concat_buffer(), split_anchors


def _split_blocks(
    headers: np.ndarray, split_anchors: np.ndarray, max_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's segment indices and a mask of those whose anchor spans other blocks.

    A complete anchor that occurs in only one document cannot contain duplicates and is skipped. An
    anchor is split only if it exceeds the block size on its own.
    """
    order = np.argsort(headers["anchor"])
    anchors = headers["anchor"][order]
    docs = headers["doc"][order]
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(starts, append=len(order))
    is_split = np.isin(anchors[starts], split_anchors)
    is_shared = is_split | (
        np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    )
    order = order[np.repeat(is_shared, counts)]
    incomplete = np.repeat(is_split, counts * is_shared)
    offsets = sizes_to_offsets(headers["size"][order])
    bounds = sizes_to_offsets(counts[is_shared])
    for anchor_slice in row_slices(offsets[bounds], max_bytes):
        start = bounds[anchor_slice.start]
        end = bounds[anchor_slice.stop]
        blocks = list(row_slices(offsets[start : end + 1], max_bytes))
        for block in blocks:
            yield order[start:end][block], incomplete[start:end][block] | (
                len(blocks) > 1
            )


def _search_block(
    headers: np.ndarray, segments: pa.Array, incomplete: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans in a block that match an earlier document, then any unresolved spans."""
    encoded = segments.dictionary_encode()
    text, text_offsets = flatten(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy()
    counts = headers["size"] - length + 1
    offsets = sizes_to_offsets(counts)
    suffixes = np.arange(offsets[-1]) + np.repeat(
        text_offsets[dict_indices] - offsets[:-1], counts
    )
    first_docs = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_docs, dict_indices, headers["doc"])
    earliest = _earliest_documents(text, text_offsets, first_docs, length)
    is_duplicate = np.repeat(headers["doc"], counts) > earliest[suffixes]

    def build_matches(mask: np.ndarray, with_bytes: bool) -> pa.RecordBatch:
        run_starts, run_ends, rows = find_runs(mask, offsets)
        rel_starts = run_starts - offsets[rows]
        sizes = run_ends - run_starts + length - 1
        data, segment_offsets = flatten(segments)
        pos = segment_offsets[rows] + rel_starts
        starts = headers["start"][rows] + rel_starts
        span_bytes = (
            substrings(data, pos, pos + sizes) if with_bytes else pa.nulls(len(rows))
        )
        return pa.record_batch(
            {
                "doc": headers["doc"][rows],
                "version": headers["version"][rows],
                "start": starts.astype(np.int32),
                "end": (starts + sizes).astype(np.int32),
                "bytes": span_bytes.cast(pa.binary()),
            }
        )

    yield build_matches(is_duplicate, with_bytes=False)
    if incomplete.any():
        yield build_matches(
            np.repeat(incomplete, counts) & ~is_duplicate, with_bytes=True
        )


def _earliest_documents(
    text: np.ndarray, offsets: np.ndarray, docs: np.ndarray, length: int
) -> np.ndarray:
    """For each suffix of the segments, return the smallest doc id sharing its first `length` bytes.

    Suffixes with a common prefix are adjacent in the suffix array.
    """
    sizes = np.diff(offsets)
    earliest = np.repeat(docs, sizes)
    suffix_lens = np.repeat(offsets[1:], sizes) - np.arange(len(text))
    sorter = SuffixSorter(text)
    for bucket in sorter.buckets(np.flatnonzero(suffix_lens >= length)):
        group_starts = np.flatnonzero(~sorter.share_prefix(bucket, length))
        min_docs = np.minimum.reduceat(earliest[bucket], group_starts)
        earliest[bucket] = np.repeat(
            min_docs, np.diff(group_starts, append=len(bucket))
        )
    return earliest


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text.

    Each span in `found` is packed into one integer as `(length << 32) + start`.
    """
    data, offsets = flatten(texts)
    packed, rows = found.flatten().to_numpy(), pc.list_parent_indices(found).to_numpy()
    starts = offsets[rows] + (packed & 0xFFFFFFFF)
    order = np.argsort(starts)
    starts, rows = starts[order], rows[order]
    ends = np.maximum.accumulate(starts + (packed[order] >> 32))
    boundary = np.ones(len(rows) + 1, bool)
    boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts, ends, rows = starts[boundary[:-1]], ends[boundary[1:]], rows[boundary[:-1]]

    list_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    removed_offsets = sizes_to_offsets(ends - starts)[list_offsets]
    remaining, _ = flatten(
        substrings(data, np.append(0, ends), np.append(starts, len(data)))
    )
    span_bounds = [(pos - offsets[rows]).astype(np.int32) for pos in (starts, ends)]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    fields = [
        unflatten(remaining, offsets - removed_offsets).cast(pa.binary()),
        pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans),
        np.diff(removed_offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["kept", "spans", "n_removed"])
