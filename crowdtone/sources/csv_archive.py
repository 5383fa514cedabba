"""Reader for CSV post archives that resolves columns by header name.

Spark's CSV reader is unsuitable here: it applies one column order to all files, and it reads each
file in a single task when quoted fields may span lines. This reader loads large files as text
lines, which Spark can split. A first pass summarizes how each split changes the quote state, which
identifies the splits that start inside a quoted field. Records are then assembled locally, and only
those that cross a split boundary are shuffled.

Small files skip these steps. Each is read once, as a single row, and split into header and records.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from crowdtone.session import materialize_as_table, get_shuffle_partitions

# Maps each output column to its name in the CSV header.
FIELDS = {
    "title": "title",
    "score": "score",
    "id": "id",
    "url": "url",
    "comms_num": "comms_num",
    "body": "body",
    "timestamp_text": "timestamp",
}

MAX_RECORD_BYTES = 256 * 2**20

_SMALL_FILE_BYTES = 2**20
# Spark's default open cost adds 4 MiB per file, which limits each task to a few small files.
_OPEN_COST_BYTES = 2**16

# Maximum number of splits whose metadata is broadcast, at about 100 bytes per split.
_BROADCAST_SPLITS = 1_000_000

# A quote opens a quoted field only at the field's start. Inside, a doubled quote is an escape.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?+)?+[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED}\z'
_UNQUOTED_FIELDS = rf"""
    transform(
        regexp_extract_all(
            ',' || if(endswith(text, '\r'), left(text, length(text) - 1), text), r',({_FIELD})'),
        field -> if(startswith(field, '"'),
                    regexp_replace(field, r'(?s)\A"|(")"|"(.*)', '$1$2'),
                    field))
"""
# In a file, a line break outside quotes ends a record. A byte order mark may precede the first.
_FIELD_IN_FILE = rf'(?:"{_QUOTED}"?+)?+[^,\n]*+'
_RECORD = rf"(?:\A\xEF\xBB\xBF)?+({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)\n?"

_PLACES = ", ".join(
    f"int(array_position(fields, '{name}'))" for name in FIELDS.values()
)

# The arrays are indexed by the split's start state: 0 for outside quotes, 1 for inside.
_SUMMARY = "offset long, split binary, ends_inside array<boolean>, records array<long>"
_PIECES = "split binary, record_no long, line_no long, text string"


def read_archive_csv(
    spark: SparkSession,
    path: str,
    file_key: str = "_metadata.file_path",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read UTF-8 CSV files into `file`, `record_no` and the archive fields as untrimmed strings.

    Records end with LF or CRLF, and blank lines between them are skipped. Empty and missing fields
    are null; unknown and extra fields are ignored. `file_key` is the SQL expression that identifies
    and orders files, such as a partition column.

    An unclosed quote turns the rest of its file into one record. A record that spans splits and
    exceeds `max_record_bytes` therefore raises `ValueError` before any task assembles it.
    """
    read_session = _get_bulk_read_session(spark)
    files = read_session.read.load(path, "binaryFile")
    is_small = _is_small(files, file_key, min(_SMALL_FILE_BYTES, max_record_bytes))
    lines = _lines_with_quote_state(
        read_session.read.text(path, lineSep="\n").filter(~is_small), file_key
    )
    records = _split_files_into_records(files.filter(is_small), file_key).unionByName(
        _records_of_lines(lines, max_record_bytes)
    )
    return _with_fields(records).selectExpr(
        "file",
        "record_no",
        *(
            f"nullif(get(fields, places[{i}] - 1), '') AS {name}"
            for i, name in enumerate(FIELDS)
        ),
    )


def _get_bulk_read_session(spark: SparkSession) -> SparkSession:
    """Return a new session tuned to list and read many files per task."""
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
            spark
        ),
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.maxPartitionBytes": None,
    }
    # Every pass must produce identical splits, even if the config or the cluster size changes.
    read_session = spark.newSession()
    for key, default in defaults.items():
        if value := spark.conf.get(key, None) or default:
            read_session.conf.set(key, value)
    return read_session


def _is_small(files: DataFrame, file_key: str, limit: int) -> Column:
    """Return a predicate on file name and size that selects files readable as a single row.

    Compressed files are excluded because they may expand to any size. No file qualifies if keys
    are not unique, because files that share a key would get overlapping record numbers.
    """
    keys = files.selectExpr(f"{file_key} AS file")
    (has_unique_keys,) = keys.selectExpr("count(DISTINCT file) = count(*)").first()
    is_uncompressed = col("_metadata.file_name").rlike(r"(?i)\.(csv|txt)$")
    return (
        lit(has_unique_keys) & is_uncompressed & (col("_metadata.file_size") <= limit)
    )


def _split_files_into_records(files: DataFrame, file_key: str) -> DataFrame:
    """Split whole files into records (`text`) with their header's column positions (`places`)."""
    # Latin-1 maps each byte to one character, so malformed text is preserved, as when read by line.
    contents = files.selectExpr(
        f"{file_key} AS file", "decode(content, 'ISO-8859-1') AS bytes"
    )
    trimmed = r"if(endswith(bytes, '\n'), left(bytes, length(bytes) - 1), bytes)"
    records_expr = rf"""
        transform(
            filter(regexp_extract_all({trimmed}, r'{_RECORD}'), text -> text NOT IN ('', '\r')),
            text -> string(encode(text, 'ISO-8859-1'))) AS records
    """
    headers = contents.selectExpr("file", records_expr).selectExpr(
        "*", "get(records, 0) AS text"
    )
    return (
        _with_fields(headers)
        .selectExpr("file", f"array({_PLACES}) AS places", "records")
        .selectExpr("file", "places", "posexplode_outer(records) AS (record_no, text)")
        .filter("record_no > 0")
    )


def _records_of_lines(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble lines into records (`text`) with their header's column positions (`places`)."""
    file_ddl = f"file {lines.schema['file'].dataType.simpleString()}"
    summaries = lines.drop("line").mapInArrow(
        _summarize_splits, f"{file_ddl}, {_SUMMARY}"
    )
    start_states = materialize_as_table(_resolve_split_start_states(summaries))
    can_broadcast = start_states.count() <= _BROADCAST_SPLITS

    def join_on_split(splits: DataFrame, df: DataFrame) -> DataFrame:
        return (broadcast(splits) if can_broadcast else splits).join(df, "split")

    lines_with_state = join_on_split(
        start_states.drop("file", "offset"), lines.drop("file", "offset")
    )
    if not can_broadcast:
        lines_with_state = lines_with_state.sortWithinPartitions("split", "line_no")
    fragments = lines_with_state.mapInArrow(partial(_pieces, False), _PIECES)
    reassembled = _reassemble_records(
        materialize_as_table(join_on_split(start_states, fragments)), max_record_bytes
    )

    headers = _with_fields(reassembled.filter("record_no = 0"))
    layouts = start_states.join(
        headers.selectExpr("file", f"array({_PLACES}) AS places"), "file"
    )
    complete = lines_with_state.mapInArrow(partial(_pieces, True), _PIECES).select(
        "split", "record_no", "text"
    )
    records = complete.union(
        reassembled.filter("record_no > 0").select(*complete.columns)
    )
    return join_on_split(layouts.select("split", "file", "places"), records).drop(
        "split"
    )


def _lines_with_quote_state(text: DataFrame, file_key: str) -> DataFrame:
    """Flag whether each line ends inside quotes, for both possible start states."""
    return text.selectExpr(
        f"{file_key} AS file",
        "_metadata.file_block_start AS offset",
        "unhex(md5(_metadata.file_block_start || _metadata.file_path)) AS split",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        f"""contains(value, '"') AND value RLIKE r'{_ENDS_IN_QUOTES}' AS from_outside""",
        f"""NOT contains(value, '"') OR '"' || value RLIKE r'{_ENDS_IN_QUOTES}' AS from_inside""",
        r"value IN ('', '\r') AS blank",
    )


def _resolve_split_start_states(summaries: DataFrame) -> DataFrame:
    """Compute whether each split `starts_inside` quotes and how many records begin `before` it.

    A split preserves the quote state, toggles it or resets it to a fixed value. The current state
    is therefore the last reset value, inverted once for every toggle since.
    """
    window = "OVER (PARTITION BY file ORDER BY offset)"
    flipped = (
        f"count_if(ends_inside[0] AND NOT ends_inside[1]) {window} % 2 = 1 AS flipped"
    )
    last_reset = "last(if(ends_inside[0] = ends_inside[1], ends_inside[0] <> flipped, NULL), true)"
    record_count = "records[int(starts_inside)]"
    return (
        summaries.selectExpr("*", flipped)
        .selectExpr(
            "*", f"coalesce({last_reset} {window}, false) <> flipped AS left_open"
        )
        .selectExpr("*", f"lag(left_open, 1, false) {window} AS starts_inside")
        .selectExpr(
            "file",
            "offset",
            "split",
            "starts_inside",
            f"sum({record_count}) {window} - {record_count} AS before",
        )
    )


def _reassemble_records(fragments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate the fragments of headers and of records that span splits or Arrow batches."""
    by_record = fragments.groupBy("file", "record_no")
    sizes = by_record.agg(expr("sum(octet_length(text)) AS size"))
    if oversized := sizes.filter(f"size > {max_record_bytes}").first():
        raise ValueError(
            f"is a quote left open in record {oversized.record_no} of {oversized.file}?"
        )
    text = r"array_join(sort_array(collect_list(struct(offset, line_no, text))).text, '\n') AS text"
    return by_record.agg(expr("min(split) AS split"), expr(text))


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", expr(_UNQUOTED_FIELDS))


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Slice batches at split boundaries and yield (first row's metadata, slice) pairs."""
    for batch in batches:
        splits = batch["split"].dictionary_encode().indices.to_numpy()
        metadata = batch.select([name for name in batch.schema.names if name != "line"])
        for start, end in pairwise(
            np.flatnonzero(np.diff(splits, prepend=-1, append=-1))
        ):
            yield metadata[start : start + 1].to_pylist()[0], batch[start:end]


def _scan_record_boundaries(
    lines: pa.RecordBatch, starts_inside: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return masks for record-start lines and continuation lines, and the final quote state."""
    from_outside, from_inside = (
        np.append(starts_inside, lines[name])
        for name in ("from_outside", "from_inside")
    )
    flipped = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.arange(len(flipped)) * (from_outside == from_inside)
    )
    in_quotes = (from_inside ^ flipped)[last_reset] ^ flipped
    return (
        ~in_quotes[:-1] & ~np.asarray(lines["blank"]),
        in_quotes[:-1],
        bool(in_quotes[-1]),
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries, schema = {}, None
    for metadata, lines in _slice_batches_by_split(batches):
        summary = summaries.setdefault(
            metadata["split"],
            {**metadata, "ends_inside": [False, True], "records": [0, 0]},
        )
        for state in (0, 1):
            is_start, _, summary["ends_inside"][state] = _scan_record_boundaries(
                lines, summary["ends_inside"][state]
            )
            summary["records"][state] += int(is_start.sum())
        schema = lines.select(["file", "offset", "split"]).schema
    if summaries:
        state_fields = [
            ("ends_inside", pa.list_(pa.bool_())),
            ("records", pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_pylist(
            list(summaries.values()), pa.schema([*schema, *state_fields])
        )


def _pieces(whole: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within each batch slice.

    Yield complete records if `whole` is true, otherwise fragments. Headers count as fragments.
    """
    split = in_quotes = record_count = None
    for metadata, lines in _slice_batches_by_split(batches):
        if metadata["split"] != split:
            split = metadata["split"]
            in_quotes = metadata["starts_inside"]
            record_count = metadata["before"]
        is_start, is_continuation, in_quotes = _scan_record_boundaries(lines, in_quotes)
        line_indices = np.flatnonzero(is_start | is_continuation)
        record_numbers = (record_count + np.cumsum(is_start) - 1)[line_indices]
        record_count += int(is_start.sum())

        bounds = np.flatnonzero(np.diff(record_numbers, prepend=-1, append=-2))
        first_lines = line_indices[bounds[:-1]]
        record_numbers = record_numbers[bounds[:-1]]
        is_complete = (
            is_start[first_lines]
            & (record_numbers > 0)
            & ~(in_quotes & (bounds[1:] == len(line_indices)))
        )
        record_lines = pa.ListArray.from_arrays(
            bounds.astype(np.int32), lines["line"].take(line_indices)
        )
        selected = np.flatnonzero(is_complete == whole)
        yield pa.record_batch(
            {
                "split": lines["split"].take(first_lines[selected]),
                "record_no": record_numbers[selected],
                "line_no": lines["line_no"].take(first_lines[selected]),
                "text": pc.binary_join(record_lines.take(selected), "\n"),
            }
        )
