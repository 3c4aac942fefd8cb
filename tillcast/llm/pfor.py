"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Values are encoded in blocks of 128 as deltas from the block minimum. Each block is bit-packed at
the width needed for 90% of its values, using one 16-byte bit plane per bit. The high bits of the
remaining values are stored in an exception list. An index of block offsets allows random access.

Layout (all little-endian): the value count (8 bytes); the index, with the minimum, first plane and
first exception of each block plus a trailing sentinel entry (4 bytes per field); the bit planes;
the exceptions' high bits (4 bytes each); and their positions within their blocks (1 byte each).
"""

import numpy as np

from tillcast.llm.ragged import lengths_to_offsets

BLOCK_SIZE = 128
PERCENTILE = 90

_PLANE_BYTES = BLOCK_SIZE // 8
_COUNT_BYTES = 8
_VALUE_DTYPE = np.dtype("<u4")
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])


def encode(values: np.ndarray) -> bytes:
    padded = (
        np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge")
        if len(values)
        else values
    )
    blocks = padded.astype(_VALUE_DTYPE, copy=False).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    percentile_deltas = np.sort(deltas, axis=1)[:, BLOCK_SIZE * PERCENTILE // 100]
    bit_widths = np.frexp(percentile_deltas)[1].astype(_VALUE_DTYPE)
    high_bits = deltas >> bit_widths[:, None]
    exceptions = np.flatnonzero(high_bits)

    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = minima
    index["plane"] = lengths_to_offsets(bit_widths)
    index["exception"] = np.searchsorted(exceptions, np.arange(len(index)) * BLOCK_SIZE)
    sections = [
        index,
        _pack_planes(deltas, bit_widths),
        high_bits.ravel()[exceptions],
        (exceptions % BLOCK_SIZE).astype(np.uint8),
    ]
    header = len(values).to_bytes(_COUNT_BYTES, "little")
    return b"".join([header, *(section.tobytes() for section in sections)])


def decode(
    encoded: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    n_values = int.from_bytes(encoded[:_COUNT_BYTES], "little")
    stop = n_values if stop is None else stop
    if not 0 <= start <= stop <= n_values:
        raise IndexError(
            f"values {start} to {stop} are not among the {n_values} stored"
        )
    index = np.frombuffer(
        encoded, _INDEX_DTYPE, -(-n_values // BLOCK_SIZE) + 1, _COUNT_BYTES
    )
    _, n_planes, n_exceptions = index[-1].tolist()
    planes_offset = _COUNT_BYTES + index.nbytes
    planes = np.frombuffer(encoded, np.uint8, n_planes * _PLANE_BYTES, planes_offset)
    high_bits = np.frombuffer(
        encoded, _VALUE_DTYPE, n_exceptions, planes_offset + planes.nbytes
    )
    positions = np.frombuffer(
        encoded,
        np.uint8,
        n_exceptions,
        planes_offset + planes.nbytes + high_bits.nbytes,
    )

    index = index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
    bit_widths = np.diff(index["plane"])
    selected_planes = planes.reshape(-1, _PLANE_BYTES)[
        index["plane"][0] : index["plane"][-1]
    ]
    blocks = _unpack_planes(selected_planes, bit_widths)
    patch_blocks = np.repeat(np.arange(len(blocks)), np.diff(index["exception"]))
    patch_slice = slice(index["exception"][0], index["exception"][-1])
    blocks[patch_blocks, positions[patch_slice]] |= (
        high_bits[patch_slice] << bit_widths[patch_blocks]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]


def _pack_planes(blocks: np.ndarray, bit_widths: np.ndarray) -> np.ndarray:
    max_width = int(bit_widths.max(initial=0))
    planes = np.empty((len(blocks), max_width, _PLANE_BYTES), np.uint8)
    for shift in range(0, max_width, 8):
        octets = (blocks >> shift).astype(np.uint8)
        for bit in range(min(8, max_width - shift)):
            packed = np.packbits(octets & (1 << bit), bitorder="little")
            planes[:, shift + bit] = packed.reshape(-1, _PLANE_BYTES)
    return planes[np.arange(max_width) < bit_widths[:, None]]


def _unpack_planes(packed: np.ndarray, bit_widths: np.ndarray) -> np.ndarray:
    max_width = int(bit_widths.max(initial=0))
    planes = np.zeros((len(bit_widths), max_width, _PLANE_BYTES), np.uint8)
    planes[np.arange(max_width) < bit_widths[:, None]] = packed
    values = np.zeros(len(bit_widths) * BLOCK_SIZE, _VALUE_DTYPE)
    for shift in range(0, max_width, 8):
        octets = np.zeros(len(values), np.uint8)
        for bit in range(min(8, max_width - shift)):
            octets |= np.unpackbits(planes[:, shift + bit], bitorder="little") * (
                1 << bit
            )
        values |= octets.astype(_VALUE_DTYPE) << shift
    return values.reshape(-1, BLOCK_SIZE)
