"""Parse a SentencePiece model file, which is a single Protocol Buffers message."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

PieceType = IntEnum("PieceType", "NORMAL UNKNOWN CONTROL USER_DEFINED UNUSED BYTE")
ModelType = IntEnum("ModelType", "UNIGRAM BPE WORD CHAR")


class Piece(NamedTuple):
    text: str
    score: float
    type: PieceType


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    type: ModelType
    unknown_text: bytes
    character_map: bytes
    adds_dummy_prefix: bool
    collapses_blanks: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a model's pieces and settings. Raise ValueError if the model requires unsupported features."""
    model = _parse_fields(model_bytes)
    trainer_spec, normalizer_spec = (
        {
            number: values[-1]
            for number, values in _parse_fields(b"".join(model[spec_field])).items()
        }
        for spec_field in (2, 3)
    )
    pieces = [
        Piece(
            entry[1][0].decode(),
            struct.unpack("<f", (entry[2] or [bytes(4)])[0])[0],
            PieceType(*entry[3] or [1]),
        )
        for entry in map(_parse_fields, model[1])
    ]
    model_type = ModelType(trainer_spec.get(3, ModelType.UNIGRAM))
    unsupported = {
        "word or character models": model_type
        not in (ModelType.UNIGRAM, ModelType.BPE),
        "models without byte fallback": not trainer_spec.get(35),
        "blanks as suffixes": trainer_spec.get(24),
        "character maps for decoding": _parse_fields(b"".join(model[5]))[2]
        not in ([], [b""]),
        "unescaped blanks": not normalizer_spec.get(5, True),
        "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
        & {piece.type for piece in pieces},
    }
    if unsupported_in_use := [
        feature for feature, is_used in unsupported.items() if is_used
    ]:
        raise ValueError(f"not supported: {', '.join(unsupported_in_use)}")
    return PieceModel(
        pieces,
        model_type,
        unknown_text=trainer_spec.get(44, " ⁇ ".encode()),
        character_map=normalizer_spec.get(2, b""),
        adds_dummy_prefix=bool(normalizer_spec.get(3, True)),
        collapses_blanks=bool(normalizer_spec.get(4, True)),
    )


def _parse_fields(message: bytes) -> dict[int, list]:
    """Return a protobuf message's values by field number, decoding varints and leaving all other values as bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        fields[number].append(
            stream.read(fixed_size or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )
    return fields


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
