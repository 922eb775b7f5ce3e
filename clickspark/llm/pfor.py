"""Patched frame-of-reference encoding of 32-bit ids (Zukowski, Héman, Nes and Boncz, 2006).

Values are encoded in blocks of 128, with the last block padded with its final value. A block stores
each value's delta from the block minimum, bit-packed at the width that fits a given percentile of
the deltas. Deltas that do not fit are exceptions, whose high bits are stored separately and patched
in during decoding. Block layout (little-endian):

    minimum u32 | width u8 | exceptions u8 | patch bytes u8
    128 deltas of `width` bits
    per exception: position u8 | high bits in `patch bytes` bytes
"""

from __future__ import annotations

import math

import numpy as np

from clickspark.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 128

_BLOCK_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8
_BLOCKS_PER_BATCH = 2048


def encode(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the encoded blocks and each block's byte offset."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    blocks = np.pad(values, (0, -len(values) % BLOCK_VALUES), "edge").reshape(
        -1, BLOCK_VALUES
    )
    encoded_batches = (
        _encode_blocks(blocks[i : i + _BLOCKS_PER_BATCH].astype("<u4"), percentile)
        for i in range(0, len(blocks), _BLOCKS_PER_BATCH)
    )
    data, sizes = map(np.concatenate, zip(*encoded_batches))
    return data.tobytes(), lengths_to_offsets(sizes)[:-1]


def decode(
    data: np.ndarray, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the non-empty range `[start, stop)`, reading only the blocks that contain it."""
    offsets = block_offsets[start // BLOCK_VALUES : -(-stop // BLOCK_VALUES)].astype(
        np.int64
    )
    decoded_batches = [
        _decode_blocks(data, offsets[i : i + _BLOCKS_PER_BATCH])
        for i in range(0, len(offsets), _BLOCKS_PER_BATCH)
    ]
    return np.concatenate(decoded_batches).ravel()[start % BLOCK_VALUES :][
        : stop - start
    ]


def _encode_blocks(
    blocks: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    headers = np.zeros(len(blocks), _BLOCK_HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    percentile_deltas = np.sort(deltas, axis=1)[
        :, math.ceil(BLOCK_VALUES * percentile / 100) - 1
    ]
    headers["width"] = _bit_lengths(percentile_deltas)
    widths = headers["width"].astype(np.uint32)[:, None]
    high_bits = deltas >> widths
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["patch_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    sizes = _patches_offset(headers) + headers["exceptions"] * (
        headers["patch_bytes"].astype(int) + 1
    )
    offsets = lengths_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    _sliding_windows(data, _BLOCK_HEADER_DTYPE.itemsize)[offsets] = headers.view(
        np.uint8
    ).reshape(len(headers), -1)
    low_bits = deltas - (high_bits << widths)
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        packed = _pack_bits(low_bits[has_width], width)
        _sliding_windows(data, width * _BYTES_PER_BIT)[
            offsets[has_width] + _BLOCK_HEADER_DTYPE.itemsize
        ] = packed

    block_indices, patch_offsets = _locate_patches(headers, offsets)
    exception_indices = np.flatnonzero(high_bits > 0)
    data[patch_offsets], patches = (
        exception_indices % BLOCK_VALUES,
        high_bits.ravel()[exception_indices],
    )
    for byte in range(4):
        has_byte = headers["patch_bytes"][block_indices] > byte
        data[patch_offsets[has_byte] + 1 + byte] = patches[has_byte] >> 8 * byte & 0xFF
    return data, sizes


def _decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    headers = (
        _sliding_windows(data, _BLOCK_HEADER_DTYPE.itemsize)[offsets]
        .view(_BLOCK_HEADER_DTYPE)
        .ravel()
    )
    deltas = np.zeros((len(offsets), BLOCK_VALUES), "<u4")
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        packed = _sliding_windows(data, width * _BYTES_PER_BIT)[
            offsets[has_width] + _BLOCK_HEADER_DTYPE.itemsize
        ]
        deltas[has_width] = _unpack_bits(packed, width)

    block_indices, patch_offsets = _locate_patches(headers, offsets)
    patches = np.zeros(len(patch_offsets), np.uint32)
    for byte in range(4):
        has_byte = headers["patch_bytes"][block_indices] > byte
        patches[has_byte] |= (
            data[patch_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_indices, data[patch_offsets]] |= (
        patches << headers["width"][block_indices]
    )
    return deltas + headers["minimum"][:, None]


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack each group of 32 values into `width` 32-bit words, least significant bit first."""
    values = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width + 1, values.shape[1]), "<u4")
    for i, value in enumerate(values):
        word, shift = divmod(i * width, 32)
        words[word] |= value << shift
        words[word + 1] |= value >> 32 - shift
    return np.ascontiguousarray(words[:width].T).reshape(len(blocks), -1).view(np.uint8)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    values = np.empty((32, words.shape[1]), "<u4")
    for i in range(32):
        word, shift = divmod(i * width, 32)
        values[i] = words[word] >> shift | words[(word + 1) % width] << 32 - shift
    return (values & (1 << width) - 1).T.reshape(len(packed), -1)


def _locate_patches(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception's patch entry."""
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    entry_indices = (
        np.arange(len(block_indices))
        - lengths_to_offsets(headers["exceptions"])[block_indices]
    )
    list_offsets = block_offsets + _patches_offset(headers)
    return block_indices, list_offsets[block_indices] + entry_indices * (
        headers["patch_bytes"][block_indices] + 1
    )


def _patches_offset(headers: np.ndarray) -> np.ndarray:
    return _BLOCK_HEADER_DTYPE.itemsize + headers["width"].astype(int) * _BYTES_PER_BIT


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row i is `data[i : i + length]`."""
    return np.lib.stride_tricks.sliding_window_view(
        data, length, writeable=data.flags.writeable
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
