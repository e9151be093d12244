"""Batch text encoding and decoding with a SentencePiece model."""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from stakemap.llm.viterbi import Segmenter

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10
_UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_NORMAL_PIECE, _USER_PIECE = 1, 4
_UNIGRAM_MODEL, _BPE_MODEL = 1, 2


class PieceCodec:
    """Batch tokenizer that uses SentencePiece for vocabulary and normalisation, not segmentation."""

    def __init__(self, model: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        model_type = next(_read_submessage_types(model, _TRAINER_FIELD), _UNIGRAM_MODEL)
        if model_type not in (_UNIGRAM_MODEL, _BPE_MODEL):
            raise ValueError("Only unigram and BPE models are supported")
        ids = list(range(len(processor)))
        pieces = processor.id_to_piece(ids)
        vocab = list(
            zip(
                pieces,
                processor.get_score(ids),
                _read_submessage_types(model, _PIECES_FIELD),
            )
        )
        normal_scores = {
            piece: score
            for piece, score, piece_type in vocab
            if piece_type == _NORMAL_PIECE
        }
        user_pieces = sorted(
            piece.encode()
            for piece, _, piece_type in vocab
            if piece_type == _USER_PIECE
        )

        # Fall back to single bytes when no piece matches, with one penalty per character.
        unknown_score = min(normal_scores.values()) - _UNKNOWN_PENALTY
        scores = {
            bytes([byte]): unknown_score * (byte not in _UTF8_CONTINUATION_BYTES)
            for byte in range(256)
        }
        piece_ids = {
            byte: processor.piece_to_id(f"<0x{byte.hex().upper()}>") for byte in scores
        }
        piece_ids |= dict(zip(map(str.encode, pieces), ids))
        scores |= dict(
            zip(map(str.encode, normal_scores), normal_scores.values())
        ) | dict.fromkeys(user_pieces, 0.0)
        if model_type == _BPE_MODEL:
            self._segmenter = Segmenter(
                dict.fromkeys(scores, 0.0), merges=normal_scores
            )
        else:
            self._segmenter = Segmenter(scores, merges={})

        self._ids = np.array([piece_ids[piece] for piece in scores], np.int32)
        self._may_cut = _find_splittable_byte_pairs(list(scores))
        self._reserved = user_pieces and re.compile(
            b"|".join(map(re.escape, reversed(user_pieces)))
        )
        self._surfaces = pa.array(map(self._surface, ids, pieces), pa.binary())
        self._added_prefix = b" " * processor.normalize("a").startswith(_SPACE_MARKER)

    def encode(self, texts: Sequence[str | None]) -> pa.ListArray:
        """Encode texts as token ids without BOS or EOS, collapsing consecutive unknown tokens."""
        chunks, chunk_offsets = self._chunks(texts)
        encoded_chunks = chunks.dictionary_encode()
        pieces = self._segmenter.segment(encoded_chunks.dictionary).take(
            encoded_chunks.indices
        )
        ids = self._ids[pieces.values.to_numpy()]
        text_offsets = pieces.offsets.to_numpy()[chunk_offsets]

        is_unknown = ids == self._library.unk_id()
        repeated_unknowns = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, text_offsets
        )
        offsets = pa.array(
            text_offsets - np.searchsorted(repeated_unknowns, text_offsets), pa.int32()
        )
        is_null = pa.array([text is None for text in texts], pa.bool_())
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, repeated_unknowns), mask=is_null
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids, treating out-of-vocabulary ids as the unknown token."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        surfaces = pa.ListArray.from_arrays(
            id_lists.offsets, self._surfaces.take(valid_ids)
        )
        raw_texts = pc.if_else(
            id_lists.is_valid(), pc.binary_join(surfaces, b""), None
        ).to_pylist()
        return [
            (
                None
                if text is None
                else text.removeprefix(self._added_prefix).decode(errors="replace")
            )
            for text in raw_texts
        ]

    def _chunks(self, texts: Sequence[str | None]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the chunks and per-text offsets."""
        normalized = [self._library.normalize(text or "").encode() for text in texts]
        concatenated = b"".join(normalized)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        byte_values = np.frombuffer(concatenated, np.uint8)
        is_boundary = np.ones(len(concatenated) + 1, bool)
        is_boundary[1:-1] = self._may_cut[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[text_offsets] = True
        for start, stop in pairwise(text_offsets) if self._reserved else ():
            for match in self._reserved.finditer(concatenated, start, stop):
                is_boundary[match.start() : match.end()] = False
                is_boundary[[match.start(), match.end()]] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(concatenated)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return chunks, np.searchsorted(boundaries, text_offsets)

    def _surface(self, piece_id: int, piece: str) -> bytes:
        if self._library.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._library.is_control(piece_id) or self._library.is_unknown(piece_id):
            return self._library.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARKER, " ").encode()


@lru_cache(maxsize=1)
def codec_for(model: bytes) -> PieceCodec:
    """Return the model's codec, cached per worker for reuse across tasks."""
    return PieceCodec(model)


def _find_splittable_byte_pairs(pieces: list[bytes]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, _UTF8_CONTINUATION_BYTES] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece)}:
        is_splittable[pair] = False
    return is_splittable.ravel()


def _read_submessage_types(model: bytes, field_number: int) -> Iterator[int]:
    """Yield the type of each submessage in a model field, defaulting to the first enum value."""
    submessages = (value for number, value in _fields(model) if number == field_number)
    return (dict(_fields(submessage)).get(_TYPE_FIELD, 1) for submessage in submessages)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 128:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 127, end
