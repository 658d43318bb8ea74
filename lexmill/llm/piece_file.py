"""Read SentencePiece model metadata that the library's Python API does not expose.

The model file is a Protocol Buffers message. Only the model type and the piece types are read.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import count

# Protobuf field numbers: the model's pieces and trainer spec, and the type field within either.
PIECES_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
# Type enum values for a BPE model and for a user-defined symbol.
MERGE_MODEL, USER_PIECE = 2, 4
# The varint wire type, and the size in bytes of each fixed-width wire type.
WIRE_TYPE_VARINT = 0
FIXED_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceFile:
    """Model metadata: whether it uses BPE (``merges``), and the ids of its user-defined symbols."""

    merges: bool
    user_ids: tuple[int, ...]

    @classmethod
    def read(cls, model_proto: bytes) -> "PieceFile":
        """Parse a serialized model that SentencePiece has already validated."""
        fields = list(_fields(model_proto))
        trainer_spec = b"".join(
            value for field_number, value in fields if field_number == TRAINER_FIELD
        )
        pieces = [
            value for field_number, value in fields if field_number == PIECES_FIELD
        ]
        user_ids = [
            piece_id
            for piece_id, piece in enumerate(pieces)
            if _get_type_field(piece) == USER_PIECE
        ]
        return cls(_get_type_field(trainer_spec) == MERGE_MODEL, tuple(user_ids))


def _get_type_field(message: bytes) -> int | None:
    return dict(_fields(message)).get(TYPE_FIELD)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_number(stream), 8)
        value = FIXED_BYTES.get(wire_type) or _number(stream)
        yield field_number, (
            value if wire_type == WIRE_TYPE_VARINT else stream.read(value)
        )


def _number(stream: BytesIO) -> int:
    value = 0
    for shift in count(0, 7):
        (byte,) = stream.read(1)
        value |= byte % 128 << shift
        if byte < 128:
            return value
