"""SentencePiece model parsing and vocabulary-based pre-tokenization."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from crowdtone.llm.batches import (
    flatten,
    sizes_to_offsets,
    is_code_point_start,
    unflatten,
)

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()

# Field numbers and enum values of SentencePiece's ModelProto message.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: a `sequence` of indices into `distinct`, and row `offsets`."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with `SPACE_MARK` replaced by a plain space.

    `ids` contains only normal pieces, so text that matches a special token is treated as plain text.
    `scores` and `surfaces` (the bytes each piece decodes to) are indexed by piece id.
    """

    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    is_bpe: bool
    dummy_prefix: bool

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Load a lossless BPE or unigram model: one with byte fallback and no text normalization.

        Any other model raises `ValueError`. Only the driver needs access to the file.
        """
        model = _parse_protobuf_fields(Path(path).read_bytes())
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        ids, scores, surfaces, byte_ids = {}, [], [], {}
        for piece_id, piece in enumerate(map(_parse_protobuf_fields, model[_PIECES])):
            text = piece[_TEXT][-1].decode()
            piece_type = _last(piece[_KIND], _NORMAL)
            scores.append(struct.unpack("<f", _last(piece[_SCORE], bytes(4)))[0])
            if piece_type == _NORMAL:
                text = text.replace(SPACE_MARK, " ")
                ids[text] = piece_id
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(text[1:-1], 16)]))
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(UNKNOWN_SURFACE if piece_type == _UNKNOWN else b"")
            else:
                raise ValueError(f"{path} has a user-defined or unused piece: {text}")
        model_type = _last(trainer[_MODEL_TYPE], _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or len(byte_ids) < 256:
            raise ValueError(f"{path} is no BPE or unigram model with byte fallback")
        if not ids.keys() >= set("".join(ids)):
            raise ValueError(
                f"{path} has pieces whose characters are no pieces themselves"
            )
        if (
            _last(normalizer[_CHARACTER_MAP], b"")
            or _last(normalizer[_SQUEEZE_SPACES], True)
            or _last(trainer[_SPACE_AS_SUFFIX], False)
        ):
            raise ValueError(f"{path} rewrites text before encoding it")
        return cls(
            ids,
            scores,
            surfaces,
            [byte_ids[byte] for byte in range(256)],
            is_bpe=model_type == _BPE,
            dummy_prefix=bool(_last(normalizer[_DUMMY_PREFIX], True)),
        )

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts at each character boundary whose adjacent byte pair occurs in no piece.

        No token can span such a boundary, so pre-tokens can be encoded independently. For typical
        models, they are words with their leading space, digits and punctuation.
        """
        data, offsets = flatten(texts)
        if self.dummy_prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + sizes_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = unflatten(data, boundaries).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_string())
        return PreTokens(
            distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        data, offsets = flatten(pa.array(list(self.ids), pa.string()))
        interior_idx = np.delete(np.arange(len(data)), offsets[:-1])
        table = np.tile(is_code_point_start(np.arange(256)), (256, 1))
        table[data[interior_idx - 1], data[interior_idx]] = False
        return table.ravel()


def _last(values: list, default: int | bytes) -> int | bytes:
    return values[-1] if values else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a Protocol Buffers message into lists of values keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
