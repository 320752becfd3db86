"""Read the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Field numbers and enum values from the published SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    Pieces are stored with a plain space in place of `SPACE_MARKER`, so a literal marker in the
    input remains an ordinary character. ``surfaces`` holds the decoded bytes for each token ID, and
    ``byte_ids`` maps byte values to IDs if the model uses byte fallback. ``merges`` is true for BPE
    models and false for unigram models.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    dummy_prefix: bool = True


def read_piece_model(path: str | os.PathLike[str] | None = None) -> PieceModel:
    """Read a unigram or BPE model, defaulting to `DEFAULT_MODEL` in ``TOKENIZER_DIR``.

    Only the calling process reads the file. Raises ``ValueError`` if the model normalizes text
    before encoding, has user-defined pieces or has pieces that cross word boundaries.
    """
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    fields = list(_iter_protobuf_fields(content))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECE
    ]
    trainer_spec, normalizer_spec = (
        dict(
            _iter_protobuf_fields(
                b"".join(value for number, value in fields if number == spec_field)
            )
        )
        for spec_field in (_TRAINER, _NORMALISER)
    )
    texts = [piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces]
    kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or set(kinds) - {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined pieces are supported"
        )
    if normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
        _SQUEEZE_SPACES, True
    ):
        raise ValueError(
            "The model normalises text, so its ids would not decode to the text"
        )
    if any(" " in text.lstrip(" ") for text in texts):
        raise ValueError("The model has pieces that span words")

    ids = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == _NORMAL
    }
    surfaces = [
        _surface_bytes(text, kind) for text, kind in zip(texts, kinds, strict=True)
    ]
    scores = [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    return PieceModel(
        ids=ids,
        scores={text: scores[piece_id] for text, piece_id in ids.items()},
        surfaces=surfaces,
        byte_ids={
            surfaces[piece_id][0]: piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == _BYTE
        },
        unknown_id=kinds.index(_UNKNOWN),
        merges=model_type == _BPE,
        dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
    )


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {_NORMAL: text, _UNKNOWN: UNKNOWN_TEXT, _CONTROL: ""}[kind].encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs, with varints as ints and other values as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The file is not a SentencePiece model")
