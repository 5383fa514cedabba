"""SentencePiece encoding and decoding of full documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from crowdtone.llm.batches import flatten, sizes_to_offsets, row_slices, substrings
from crowdtone.llm.frames import text_udf, whole_text, with_fields
from crowdtone.llm.tokens.viterbi import Segmenter
from crowdtone.llm.tokens.vocabulary import UNKNOWN_SURFACE, Vocabulary

# Each distinct word is encoded once per batch, so larger batches save more repeated work.
_ENCODE_BATCH_BYTES = 6 * 2**20
_DECODE_BATCH_TOKENS = 2**18


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`: the encoding of the full `text`, without BOS or EOS tokens.

    The ids match SentencePiece's, with one exception. SentencePiece treats a literal U+2581 as a
    space, which is lossy; here that character uses byte fallback, so every text round-trips.

    Rows are encoded independently, without a shuffle, so duplicate rows are preserved. Null or
    empty text produces no ids. An existing `token_ids` column is replaced and other columns pass
    through. There is no text length limit, and empty input produces empty output.
    """
    encode_udf = text_udf(_Encoder(vocabulary), "array<int>", _ENCODE_BATCH_BYTES)
    return docs.withColumn("token_ids", encode_udf(whole_text()))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, into: str = "text"
) -> DataFrame:
    """Decode `token_ids` to the text column named by `into`, replacing it if it exists.

    Null lists, empty lists and control pieces decode to an empty string. Null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    @arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return decoder(lists)

    return df.withColumn(into, make_valid_utf8(decode("token_ids").cast("string")))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode_texts`, but also add `n_tokens` and a lossless-decoding flag, `round_trip`."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        fields = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(decoder(ids), texts),
        ]
        return pa.StructArray.from_arrays(
            fields, ["token_ids", "n_tokens", "round_trip"]
        )

    schema = "struct<token_ids array<int>, n_tokens long, round_trip boolean>"
    return with_fields(
        docs,
        text_udf(encode_and_verify_batch, schema, _ENCODE_BATCH_BYTES)(whole_text()),
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._segment = Segmenter(vocabulary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._vocabulary.pre_tokens(texts)
        piece_ids = self._segment(pre_tokens.distinct).take(pre_tokens.sequence)
        offsets = piece_ids.offsets.to_numpy()[pre_tokens.offsets]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), piece_ids.values)


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._surfaces = pa.array(
            [*vocabulary.surfaces, UNKNOWN_SURFACE], pa.large_binary()
        )
        # Flag pieces whose leading space is the encoder's dummy prefix when they start a text.
        self._prefixed = np.zeros(len(self._surfaces), bool)
        if vocabulary.dummy_prefix:
            self._prefixed[
                [i for piece, i in vocabulary.ids.items() if piece[0] == " "]
            ] = True

    def __call__(self, lists: pa.Array) -> pa.Array:
        slices = list(row_slices(_list_offsets(lists), _DECODE_BATCH_TOKENS)) or [
            slice(0)
        ]
        return pa.concat_arrays([self._spell(lists[rows]) for rows in slices])

    def _spell(self, lists: pa.Array) -> pa.Array:
        unknown_id = len(self._surfaces) - 1
        ids = lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = flatten(self._surfaces.take(ids))
        row_offsets = token_offsets[_list_offsets(lists)]
        starts = row_offsets[:-1].copy()
        ends = row_offsets[1:]
        non_empty = starts < ends
        starts[non_empty] += self._prefixed[
            ids[np.searchsorted(token_offsets, starts[non_empty], "right") - 1]
        ]
        return substrings(data, starts, ends).cast(pa.binary())


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
