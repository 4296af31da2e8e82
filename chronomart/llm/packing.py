"""Compression of bytes and integer arrays to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard


def compress_in_blocks(
    compressor: zstandard.ZstdCompressor, parts: Sequence[bytes]
) -> bytes:
    """Compress `parts` into one zstd frame, flushing a block after each so it gets its own entropy coding."""
    stream = compressor.compressobj(sum(map(len, parts)))
    blocks = [
        stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, stream.flush()])


def pack(values: np.ndarray) -> bytes:
    """Compress integers from 0 to 2**64 - 1 as byte planes, least significant byte first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = [
        plane.tobytes()
        for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    ]
    # Short matches in numeric data are coincidental and cost more to encode than they save.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    return bytes([width]) + compress_in_blocks(
        zstandard.ZstdCompressor(compression_params=params), planes
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode ascending integers and compress them with `pack`."""
    return pack(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
