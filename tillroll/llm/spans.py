"""Vectorised span extraction and hashing for a batch of texts stored as a flat NumPy buffer with offsets.

Throughout, ``offsets`` has one more element than there are lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Unicode has no letters or digits from this code point on.
_CASEFOLD_TABLE_SIZE = 0x34000


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def casefold_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points and text offsets. Anything but a letter, mark or digit maps to 0."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return _casefold_table().take(code_points, mode="clip"), lengths_to_offsets(
        [len(text) for text in strings]
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of equal non-zero values within each text and return their starts, lengths and per-text offsets."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(values[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return (
        starts,
        boundaries[nonzero_runs + 1] - starts,
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    windows = uint64_windows(data)
    heads = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = splitmix64_mix(heads + lengths.astype(np.uint64) * HASH_MULTIPLIER)

    long_spans = np.flatnonzero(lengths > 8)
    n_tails = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tails)
    tail_pos = 8 * concat_ranges(np.ones_like(n_tails), n_tails)
    tails = windows[starts[span_idx] + tail_pos] & _LOW_BYTE_MASKS.take(
        lengths[span_idx] - tail_pos, mode="clip"
    )
    np.add.at(
        hashes,
        span_idx,
        splitmix64_mix(tails - tail_pos.astype(np.uint64) * HASH_MULTIPLIER),
    )
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@cache
def _casefold_table() -> np.ndarray:
    chars = map(chr, range(_CASEFOLD_TABLE_SIZE + 1))
    return np.array(
        [
            ord(char.casefold()[0]) * (unicodedata.category(char)[0] in "LMN")
            for char in chars
        ],
        np.uint32,
    )
