"""Scalar reference implementation of the Avro specification, used to verify the batched codec."""

import io
import struct

from pyspark.sql.types import StructType

from roadloom.feeds.messages import Feed

_STRUCT_FORMATS = {"float": "<f", "double": "<d", "boolean": "?"}


def encode_varint(value: int) -> bytes:
    """Encode an integer as a zigzag varint."""
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def encode(row: dict, schema: StructType) -> bytes:
    """Encode a row as an Avro record."""
    encoded = b""
    for field in schema:
        value = row.get(field.name)
        type_name = field.dataType.simpleString()
        if field.nullable:
            encoded += encode_varint(value is not None)
        if value is None:
            continue
        if type_name == "string":
            encoded += encode_varint(len(value.encode())) + value.encode()
        else:
            encoded += (
                struct.pack(_STRUCT_FORMATS[type_name], value)
                if type_name in _STRUCT_FORMATS
                else encode_varint(value)
            )
    return encoded


def frame(row: dict, feed: Feed) -> bytes:
    """Encode a row as a message value: magic byte, schema ID and Avro record."""
    return struct.pack(">bi", 0, feed.schema_id) + encode(row, feed.record)


def decode_message(value: bytes | None, feed: Feed) -> dict | str:
    """Decode a message value into a record, or return the failure reason."""
    if value is None:
        return "null_value"
    if len(value) < 5:
        return "short_frame"
    if value[0]:
        return "bad_magic"
    stream = io.BytesIO(value[5:])
    try:
        return {
            field.name: _read(stream, field.dataType.simpleString(), field.nullable)
            for field in feed.record
        }
    except ValueError:
        return "bad_body"


def _read_bytes(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise ValueError("out of bytes")
    return stream.read(size)


def _read(stream: io.BytesIO, type_name: str, nullable: bool = False):
    if nullable and not (0, 1).index(_read(stream, "bigint")):
        return None
    if type_name == "string":
        return _read_bytes(stream, _read(stream, "bigint")).decode(errors="replace")
    if type_name in _STRUCT_FORMATS:
        return struct.unpack(
            _STRUCT_FORMATS[type_name],
            _read_bytes(stream, struct.calcsize(_STRUCT_FORMATS[type_name])),
        )[0]
    zigzag = 0
    for byte_index in range(10):
        (byte,) = _read_bytes(stream, 1)
        zigzag += byte % 128 * 128**byte_index
        if byte < 128:
            break
    if byte >= 128 or zigzag >= 2 ** (32 if type_name == "int" else 64):
        raise ValueError("too wide")
    return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
