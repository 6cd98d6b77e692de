"""Vectorized encoding and decoding of integer segments as compact binary values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import sizes_to_offsets, to_bytes_and_offsets

_STOP_BIT = 0x80
_LOW_BYTES = 5


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of counts as a binary of base-128 varints. These can be concatenated."""
    multibyte = np.flatnonzero(counts >= _STOP_BIT)
    sizes = np.ones(len(counts), np.int8)
    sizes[multibyte] = (np.frexp(counts[multibyte])[1] + 6) // 7
    byte_offsets = sizes_to_offsets(sizes)
    encoded = np.zeros(byte_offsets[-1], np.uint8)
    encoded[byte_offsets[1:] - 1] = counts.astype(np.uint8) | _STOP_BIT
    for i in range(1, sizes.max(initial=1)):
        multibyte = multibyte[sizes[multibyte] > i]
        encoded[byte_offsets[multibyte + 1] - 1 - i] = (
            counts[multibyte] >> 7 * i & _STOP_BIT - 1
        )
    return _to_binary_array(encoded, byte_offsets[offsets])


def unpack_counts(data: bytes) -> np.ndarray:
    encoded = np.frombuffer(data, np.uint8)
    stop_indices = np.flatnonzero(encoded >= _STOP_BIT)
    counts = (encoded[stop_indices] - _STOP_BIT).astype(np.int64)
    sizes = np.diff(stop_indices, prepend=-1)
    multibyte = np.flatnonzero(sizes > 1)
    for i in range(1, sizes.max(initial=1)):
        multibyte = multibyte[sizes[multibyte] > i]
        counts[multibyte] |= (
            encoded[stop_indices[multibyte] - i].astype(np.int64) << 7 * i
        )
    return counts


def pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Pack each sorted, non-empty segment into delta-encoded high bytes and raw low bytes."""
    high = (hashes >> 8 * _LOW_BYTES).view(np.int64)
    deltas = np.diff(high, prepend=0)
    deltas[offsets[:-1]] = high[offsets[:-1]]
    low = hashes.astype("<u8").view(f"V{_LOW_BYTES},V{8 - _LOW_BYTES}")["f0"].tobytes()
    return pack_counts(deltas, offsets), _to_binary_array(low, offsets * _LOW_BYTES)


def unpack_hashes(
    deltas: pa.Array, low_bytes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Decode all segments into a flat array of hashes and the segment offsets."""
    low, offsets = to_bytes_and_offsets(low_bytes)
    offsets = offsets // _LOW_BYTES
    prefix_sums = sizes_to_offsets(unpack_counts(to_bytes_and_offsets(deltas)[0]))
    high = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    unmasked_low = np.ndarray(len(high), "<u8", low + bytes(8), strides=(_LOW_BYTES,))
    bits = 8 * _LOW_BYTES
    return high.view(np.uint64) << bits | unmasked_low & (1 << bits) - 1, offsets


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
