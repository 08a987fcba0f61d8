"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Values are replaced by their frequency rank, and each rank is split into chunks, least significant bits first. Level 0
holds the first 8 bits of every rank, and each further level the next 4 bits of the ranks that need them. Each level has
a bitmap of continuation bits, and the number of set bits before an entry is its index in the next level. A directory
stores that prefix count for every 512th entry, so computing it takes one lookup and at most 64 bytes of the bitmap.
(Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes", 2013.)

Binary layout, with numbers stored as little-endian unsigned 32-bit integers:

    header: number of levels, number of distinct values, entry count per level, values ordered by rank
    each level: chunks, followed by the bitmap and directory (both omitted for the last level)
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_UINT32_DTYPE = np.dtype("<u4")
_FIRST_CHUNK_BITS, _LATER_CHUNK_BITS = 8, 4
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 vocabulary IDs. Working memory includes a counter for each ID up to the largest."""
    counts = np.bincount(values)
    values_by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_value = np.zeros(len(counts), np.uint32)
    rank_by_value[values_by_rank] = np.arange(len(values_by_rank))

    remaining = rank_by_value[values]
    chunk_bits = _FIRST_CHUNK_BITS
    level_sizes, sections = [], []
    while True:
        level_sizes.append(len(remaining))
        sections.append(_pack_chunks(remaining, chunk_bits))
        remaining = remaining >> chunk_bits
        chunk_bits = _LATER_CHUNK_BITS
        continuation_mask = remaining != 0
        if not continuation_mask.any():
            header = np.concatenate(
                [[len(level_sizes), len(values_by_rank)], level_sizes, values_by_rank]
            ).astype(_UINT32_DTYPE)
            return b"".join([header, *sections])
        bitmap = np.packbits(
            np.pad(continuation_mask, (0, -len(remaining) % _BLOCK_BITS)),
            bitorder="little",
        )
        block_popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        sections += [
            bitmap,
            (np.cumsum(block_popcounts) - block_popcounts).astype(_UINT32_DTYPE),
        ]
        remaining = remaining.compress(continuation_mask)


class _Level(NamedTuple):
    """A level's chunk width in bits and the file offsets of its three sections."""

    bits: int
    chunks: int
    bitmap: int
    directory: int


class CodeReader:
    """Random-access reader for codes starting at ``offset`` in an open file. Reads only the bytes a lookup needs."""

    def __init__(self, file: pa.NativeFile, offset: int = 0):
        self._file = file
        n_levels, n_distinct = self._read(offset, 2, _UINT32_DTYPE).tolist()
        header = self._read(
            offset + 2 * _UINT32_DTYPE.itemsize, n_levels + n_distinct, _UINT32_DTYPE
        )
        level_sizes = header[:n_levels].tolist()
        self._by_rank = header[n_levels:]
        self._size, self._levels = level_sizes[0], []

        chunks_offset = offset + (2 + len(header)) * _UINT32_DTYPE.itemsize
        chunk_bits = _FIRST_CHUNK_BITS
        for size in level_sizes:
            n_blocks = -(-size // _BLOCK_BITS)
            bitmap_offset = chunks_offset + -(-size * chunk_bits // 8)
            directory_offset = bitmap_offset + n_blocks * _BLOCK_BYTES
            self._levels.append(
                _Level(chunk_bits, chunks_offset, bitmap_offset, directory_offset)
            )
            chunks_offset = directory_offset + n_blocks * _UINT32_DTYPE.itemsize
            chunk_bits = _LATER_CHUNK_BITS

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at positions ``[start, stop)`` as little-endian unsigned 32-bit integers."""
        if not 0 <= start <= stop <= self._size:
            raise IndexError(f"{start} to {stop} is outside the {self._size} values")
        return self._by_rank[self._ranks(0, start, stop)]

    def _ranks(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        ranks = self._chunks(level, start, stop).astype(np.uint32)
        if depth + 1 == len(self._levels):
            return ranks
        block, bit_offset = divmod(start, _BLOCK_BITS)
        n_bits = bit_offset + len(ranks)
        packed = self._read(level.bitmap + block * _BLOCK_BYTES, -(-n_bits // 8))
        continuation_mask = np.unpackbits(packed, count=n_bits, bitorder="little").view(
            bool
        )
        continued_idx = np.flatnonzero(continuation_mask[bit_offset:])
        if len(continued_idx):
            prefix_count = self._read(
                level.directory + block * _UINT32_DTYPE.itemsize, 1, _UINT32_DTYPE
            )[0]
            next_start = int(prefix_count) + int(
                np.count_nonzero(continuation_mask[:bit_offset])
            )
            ranks[continued_idx] |= (
                self._ranks(depth + 1, next_start, next_start + len(continued_idx))
                << level.bits
            )
        return ranks

    def _chunks(self, level: _Level, start: int, stop: int) -> np.ndarray:
        if level.bits == _FIRST_CHUNK_BITS:
            return self._read(level.chunks + start, stop - start)
        packed = self._read(level.chunks + start // 2, (stop + 1) // 2 - start // 2)
        return np.column_stack([packed & 0x0F, packed >> 4]).ravel()[start % 2 :][
            : stop - start
        ]

    def _read(self, offset: int, count: int, dtype=np.uint8) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )


def _pack_chunks(ranks: np.ndarray, chunk_bits: int) -> np.ndarray:
    low_bytes = ranks.astype(np.uint8)
    if chunk_bits == _FIRST_CHUNK_BITS:
        return low_bytes
    nibbles = np.pad(low_bytes & 0x0F, (0, len(ranks) % 2))
    return nibbles[::2] | nibbles[1::2] << 4
