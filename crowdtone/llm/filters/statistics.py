"""Per-document text statistics: word, character, line and repetition counts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdtone.llm.batches import (
    WORD_BYTES,
    ByteRuns,
    make_byte_mask,
    count_by_row,
    find_runs,
    flatten,
    is_code_point_start,
    substrings,
)
from crowdtone.llm.frames import text_udf, whole_text, with_fields

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echo_words",
)
WINDOW_WORDS = 5

_SYMBOLS = make_byte_mask(b"#*$%&|<>")
_CAPITALS = make_byte_mask(string.ascii_uppercase.encode())


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over the full `text`, splitting words on ASCII whitespace.

    - `n_words`: number of words.
    - `word_chars`: code points in those words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_capitals`: ASCII uppercase letters.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in any five-word window that occurs more than once in the text.
    - `n_echo_words`: words identical to the previous word.

    All counts are 0 for null or empty text. Rows are processed independently. Existing columns
    are preserved unless a statistic of the same name replaces them.
    """
    fields = ", ".join(f"{name} long" for name in STATISTICS)
    return with_fields(
        docs, text_udf(_compute_statistics, f"struct<{fields}>")(whole_text())
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = flatten(texts)
    in_word = WORD_BYTES[data]
    words, lines = find_runs(in_word, offsets), find_runs(data != ord("\n"), offsets)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    lines = ByteRuns(*(column[has_words] for column in lines))
    word_ids = _factorize_per_row(data, words)
    line_ids = _factorize_per_row(data, lines)
    is_duplicate_line = line_ids[1:] <= np.maximum.accumulate(line_ids)[:-1]

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    counts = [
        count_per_text(words.rows),
        np.diff(offsets)
        - count_by_row(~(in_word & is_code_point_start(data)), offsets),
        count_by_row(_SYMBOLS[data], offsets),
        count_per_text(lines.rows[1:][is_duplicate_line]),
        count_per_text(words.rows[_in_repeated_window(word_ids)]),
        count_per_text(lines.rows),
        count_by_row(_CAPITALS[data], offsets),
        count_per_text(words.rows[1:][word_ids[1:] == word_ids[:-1]]),
    ]
    return pa.StructArray.from_arrays(counts, STATISTICS)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as integer ids, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_per_row(data: np.ndarray, runs: ByteRuns) -> np.ndarray:
    """Encode byte runs as integer ids, shared only by identical runs within the same text."""
    return _factorize(
        pa.array(runs.rows << 32 | _factorize(substrings(data, runs.starts, runs.ends)))
    )


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated windows.

    Word ids are never shared between texts, so a repeated window cannot cross a text boundary.
    """
    starts = np.arange(max(0, len(word_ids) - WINDOW_WORDS + 1))
    window_ids = word_ids[starts]
    for size in range(1, WINDOW_WORDS + 1):
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
        if size < WINDOW_WORDS:
            window_ids = _factorize(
                pa.array(window_ids << 32 | word_ids[starts + size])
            )
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
