"""Shingle sets and their HyperMinHash sketches.

A set's hashes are partitioned into ``N_BUCKETS`` buckets. Each bucket stores its minimum in a compact floating-point
form: the count of leading zeros and the bits after the first set bit. That takes 16 bits where plain MinHash takes 64,
and the few collisions it causes can be estimated and subtracted.
(Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017.)

Short texts leave buckets empty, so sketches are densified for LSH banding: each empty bucket is filled from the first
non-empty bucket in its own fixed random probe order. Densified registers are flagged, and estimates ignore them.
(Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017.)
"""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm import spans

_BUCKET_BITS = 8
N_BUCKETS = 1 << _BUCKET_BITS
REGISTER = np.dtype("<u2")
MANTISSA_BITS = 10
DENSIFIED_FLAG = 1 << 15
PARITY_BITS = 1 << 13
_MAX_ZEROS = 30
# A pair at the threshold is underestimated by this many standard errors with a probability of about 3e-6.
_STANDARD_ERRORS = 4.5
# The paper's constant for the expected collisions between two sets of equal size.
_COLLISION_FACTOR = 0.169919487159739


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets of the sets.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text with fewer than ``n_words`` words yields
    one shingle, or none if it has no words.
    """
    data, offsets = spans.utf8_bytes(texts)
    data = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
    starts, lengths, word_offsets = spans.find_runs(~spans.is_space(data), offsets)
    word_counts = np.diff(word_offsets)
    padding = n_words - 1

    text_starts = word_offsets[:-1] + padding * np.arange(len(texts))
    padded = np.zeros(len(starts) + padding * (len(texts) + 1), np.uint64)
    padded[spans.concat_ranges(text_starts, word_counts)] = spans.hash_spans(
        data, starts, lengths
    )
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(n_words):
        rolling_hashes = (
            rolling_hashes * spans.HASH_MULTIPLIER
            + padded[shift : shift + len(rolling_hashes)]
        )

    sizes = np.maximum(word_counts - padding, word_counts > 0)
    hashes = spans.splitmix64_mix(
        rolling_hashes[spans.concat_ranges(text_starts, sizes)]
    )
    bounds = spans.lengths_to_offsets(sizes)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of sorted hashes. An empty set yields all zeros."""
    n_sets = len(offsets) - 1
    register_indices = spans.parent_indices(offsets) * N_BUCKETS + (
        hashes >> (64 - _BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fraction, exponent = np.frexp(
        ((hashes[min_indices] << _BUCKET_BITS) >> 12 | 1) / 2.0**52
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    raw_registers = np.zeros(n_sets * N_BUCKETS, REGISTER)
    raw_registers[register_indices[min_indices]] = (
        np.minimum(-exponent, _MAX_ZEROS) + 1
    ) << MANTISSA_BITS | mantissa

    registers = raw_registers.copy()
    empty = np.flatnonzero(
        (raw_registers == 0) & np.repeat(np.diff(offsets) > 0, N_BUCKETS)
    )
    for probes in _densification_probe_orders():
        if not len(empty):
            break
        bucket = empty % N_BUCKETS
        probed_values = raw_registers[empty - bucket + probes[bucket]]
        hits = np.flatnonzero(probed_values)
        source_keys = (
            probed_values[hits].astype(np.int64) * N_BUCKETS + probes[bucket[hits]]
        )
        registers[empty[hits]] = (
            spans.splitmix64_mix(
                (source_keys * N_BUCKETS + bucket[hits]).view(np.uint64)
            )
            >> 49
            | DENSIFIED_FLAG
        )
        empty = empty[probed_values == 0]
    return registers.reshape(n_sets, N_BUCKETS)


def decode_registers(sketches: pa.Array) -> np.ndarray:
    """Decode a column of serialised sketches into one row of registers per sketch."""
    return spans.utf8_bytes(sketches)[0].view(REGISTER).reshape(-1, N_BUCKETS)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
):
    """Return the collision-corrected Jaccard estimate and the number of buckets used, for each pair of sketches.

    The sets must be non-empty.
    """
    in_a = a < DENSIFIED_FLAG
    in_b = b < DENSIFIED_FLAG
    matches = np.count_nonzero((a == b) & in_a, axis=1)
    in_both = np.count_nonzero(in_a & in_b, axis=1)
    in_either = np.count_nonzero(in_a | in_b, axis=1)
    size_balance = 4.0 * size_a * size_b / (size_a + size_b) ** 2.0
    collision_prob = _COLLISION_FACTOR * size_balance / (1 << MANTISSA_BITS)
    return (matches - collision_prob * in_both) / (
        1 - collision_prob
    ) / in_either, in_either


def may_reach_threshold(
    a: np.ndarray,
    b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the pairs whose similarity may reach ``threshold`` and should be verified.

    The error margin accounts for the buckets sampling a pair's union without replacement.
    """
    estimate, n_sampled = estimate_jaccard(a, b, size_a, size_b)
    unsampled_fraction = np.maximum(
        1 - n_sampled * (1 + threshold) / (size_a + size_b), 0
    )
    std_error = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / n_sampled)
    return estimate >= threshold - _STANDARD_ERRORS * std_error - 1 / n_sampled


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Return a bitmap with one bit per hash slot, set if an odd number of the set's shingles map to that slot.

    Common shingles cancel out, so the Hamming distance of two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020.)
    """
    return np.packbits(
        np.bincount((hashes % PARITY_BITS).astype(np.intp), minlength=PARITY_BITS) & 1
    ).tobytes()


@cache
def _densification_probe_orders() -> np.ndarray:
    """Return the probe orders: row ``k`` holds the ``k``-th bucket to probe for each bucket."""
    sort_keys = spans.splitmix64_mix(
        np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64) * spans.HASH_MULTIPLIER
    )
    return np.argsort(sort_keys.reshape(N_BUCKETS, N_BUCKETS), axis=0)
