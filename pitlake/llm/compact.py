"""Serialize multiple arrays into a single compressed binary value.

Spark adds tens of bytes of overhead per row, while a corpus averages six bytes per word. Operators
that store or shuffle per-word data therefore use packed arrays, at about two bytes per element.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from pitlake.llm.arrays import lengths_to_offsets, unflatten_strings, flatten_strings

# Per-array header: encoding, NumPy type code and length.
_HEADER = "<ccI"
_PLAIN, _STEPS, _STRINGS = b"P", b"D", b"S"
_COMPRESSION_LEVEL = 1


def pack(*arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize and compress arrays of non-negative integers, floats or Arrow byte strings."""
    sections = [section for array in arrays for section in _encode_sections(array)]
    stream = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compressobj(
        sum(map(len, sections))
    )
    # Flush a block after each section so that sections are entropy-coded separately.
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(section) + stream.flush(flush_mode) for section in sections
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray | pa.Array]:
    """Deserialize the output of ``pack``. Integers and booleans are returned as int64."""
    data = zstandard.decompress(packed)
    end = 0
    arrays = []
    while end < len(data):
        encoding, type_code, length = struct.unpack_from(_HEADER, data, end)
        dtype = np.dtype(type_code.decode())
        start = end + struct.calcsize(_HEADER)
        end = start + length * dtype.itemsize
        byte_planes = np.frombuffer(data, np.uint8)[start:end].reshape(
            dtype.itemsize, length
        )
        values = np.stack(byte_planes, axis=1).ravel().view(dtype)
        if encoding == _STRINGS:
            arrays.append(unflatten_strings(values, lengths_to_offsets(arrays.pop())))
        elif encoding == _STEPS:
            arrays.append(np.cumsum(values, dtype=dtype).astype(np.int64))
        else:
            arrays.append(values if dtype.kind == "f" else values.astype(np.int64))
    return arrays


def _encode_sections(
    array: np.ndarray | pa.Array, encoding: bytes = _PLAIN
) -> Iterator[bytes]:
    """Encode numbers as one section per byte plane, and strings as lengths followed by bytes."""
    if isinstance(array, pa.Array):
        data, offsets = flatten_strings(array)
        yield from _encode_sections(np.diff(offsets))
        yield from _encode_sections(data, _STRINGS)
        return
    if array.dtype.kind != "f":
        array = array.astype(np.min_scalar_type(int(array.max(initial=0))))
        # Delta-encode multi-byte integers that are mostly ascending. Negative deltas wrap around.
        if array.itemsize > 1 and 4 * np.count_nonzero(array[1:] < array[:-1]) < len(
            array
        ):
            encoding = _STEPS
            array = np.diff(array, prepend=array.dtype.type(0))
    first, *rest = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    )
    yield struct.pack(
        _HEADER, encoding, array.dtype.char.encode(), len(array)
    ) + first.tobytes()
    yield from (plane.tobytes() for plane in rest)
