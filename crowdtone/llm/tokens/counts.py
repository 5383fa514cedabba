"""BPE token counting that skips merging for pre-tokens known to encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace

from crowdtone.llm.batches import code_points, batch_by_length, sizes_to_offsets
from crowdtone.llm.frames import text_udf, whole_text
from crowdtone.llm.tokens.merges import PairTable, merge_steps, find_reachable_tokens
from crowdtone.llm.tokens.vocabulary import SPACE_MARK, Vocabulary

# Equal-length pre-tokens are merged in batches of `_BATCH_CHARACTERS` characters. This is quadratic
# in pre-token length, so those longer than `_BATCHED_LENGTH` are merged individually using a heap.
_BATCH_CHARACTERS = 2**16
_BATCHED_LENGTH = 48

# The first code points that require two, three and four bytes in UTF-8.
_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`: the length of the BPE encoding of the full `text`, without special tokens.

    Rows are processed independently, without a shuffle, so duplicate rows are preserved. Null or
    empty text has 0 tokens. An existing `n_tokens` column is replaced and other columns pass
    through. There is no text length limit, and empty input produces empty output.
    """
    count_udf = text_udf(TokenCounter(vocabulary), "long", slice_bytes=2**22)
    normalized_text = replace(whole_text(), lit(SPACE_MARK), lit(" "))
    return docs.withColumn("n_tokens", count_udf(normalized_text))


class TokenCounter:
    """Counts tokens in a batch of texts. Reachable tokens are precomputed on init, once per job."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if not vocabulary.is_bpe:
            raise ValueError(
                "counting by merges needs a BPE model; encode texts for any other"
            )
        self._vocabulary = vocabulary
        self._pairs = PairTable(vocabulary)
        self._whole = pa.array(
            [piece for piece, _ in find_reachable_tokens(vocabulary)], pa.large_string()
        )
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in vocabulary.ids.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, self._pairs.inert, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._vocabulary.pre_tokens(texts)
        counts = np.ones(len(pre_tokens.distinct), np.int64)
        unmatched_idx = pc.indices_nonzero(
            pc.invert(pc.is_in(pre_tokens.distinct, self._whole))
        )
        counts[unmatched_idx.to_numpy()] = self._merged_counts(
            pre_tokens.distinct.take(unmatched_idx)
        )
        return pa.array(
            np.diff(sizes_to_offsets(counts[pre_tokens.sequence])[pre_tokens.offsets])
        )

    def _merged_counts(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word as characters minus merges. Unknown characters count per byte."""
        characters, offsets = code_points(words)
        symbols = self._character_ids.take(characters, mode="clip")
        tokens_per_char = np.ones(len(symbols), np.int64)
        is_unknown = symbols == self._pairs.inert
        tokens_per_char[is_unknown] += np.searchsorted(
            _WIDTH_THRESHOLDS, characters[is_unknown], "right"
        )
        counts = np.diff(sizes_to_offsets(tokens_per_char)[offsets])
        for rows, positions in batch_by_length(offsets, _BATCH_CHARACTERS):
            if positions.shape[1] <= _BATCHED_LENGTH:
                counts[rows] -= self._pairs.count_merges(symbols[positions])
            else:
                long_words = words.take(rows).to_pylist()
                counts[rows] -= [
                    len(merge_steps(self._vocabulary, word)) for word in long_words
                ]
        return counts
