"""Find approximate matches of short patterns in long texts, using the q-gram lemma and banded alignment.

If n characters match a text with at most k edits, the two share at least ``n + 1 - q * (k + 1)`` q-grams, and these
lie on ``k + 1`` adjacent diagonals of the alignment matrix. Bands of diagonals overlap by half, so one band contains
them all. Only bands with that many hits are aligned, and the filter has no false negatives.
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006.)
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillroll.llm.spans import (
    HASH_MULTIPLIER,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)

MAX_Q = 8
_HITS_AT_ONCE = 1 << 17
_ALIGNMENTS_AT_ONCE = 1024
_CUTOFF_CHECK_INTERVAL = 8
_POSITION_BITS = 28


@dataclass(frozen=True)
class MatchRule:
    """Settings for splitting items into overlapping segments that match with up to ``error_rate`` edits per character.

    Segments have length ``segment_chars`` and stride ``step_chars``; the last is aligned to the end of the item. A
    shorter item is a single segment. Items under ``min_item_chars``, such as "yes", would match by chance and do not
    count as evidence.
    """

    segment_chars: int = 80
    step_chars: int = 8
    error_rate: float = 0.1
    min_item_chars: int = 20

    def __post_init__(self):
        if not (
            0 <= self.error_rate < 0.5
            and 0 < self.step_chars <= self.segment_chars
            and self.min_item_chars > 0
        ):
            raise ValueError(
                "need 0 <= error_rate < 0.5, 0 < step_chars <= segment_chars and min_item_chars > 0"
            )

    def segment_length(self, n_chars: int) -> int:
        return min(n_chars, self.segment_chars)

    def segment_starts(self, n_chars: int) -> list[int]:
        last_start = n_chars - self.segment_length(n_chars)
        return [*range(0, last_start, self.step_chars), last_start]

    def max_edits(self, n_chars: int) -> int:
        return int(self.segment_length(n_chars) * self.error_rate + 1e-9)

    def gram_length(self, n_chars: int) -> int:
        """Return the largest q, up to ``MAX_Q``, for which the lemma guarantees a shared q-gram."""
        return min(MAX_Q, self.segment_length(n_chars) // (self.max_edits(n_chars) + 1))


class QGramIndex:
    """An inverted index of q-gram positions in a set of items. Items and texts are arrays of non-zero code points."""

    def __init__(self, items: Sequence[np.ndarray], rule: MatchRule):
        sizes = np.array([len(item) for item in items])
        offsets = lengths_to_offsets(sizes)
        self._chars = np.concatenate(items)
        self._q = min(rule.gram_length(size) for size in sizes.tolist())

        starts = [
            offset + np.array(rule.segment_starts(size))
            for offset, size in zip(offsets, sizes)
        ]
        self._item = np.repeat(
            np.arange(len(items)), [len(item_starts) for item_starts in starts]
        )
        self._start = np.concatenate(starts)
        self._length = np.array([rule.segment_length(size) for size in sizes])[
            self._item
        ]
        self._max_edits = np.array([rule.max_edits(size) for size in sizes])[self._item]
        self._last_gram = self._start + self._length - self._q
        self._min_hits = self._length + 1 - self._q * (self._max_edits + 1)
        self._longest, self._fewest_hits = int(self._length.max()), int(
            self._min_hits.min()
        )
        # Half the band width exceeds the maximum diagonal drift of any alignment.
        self._band_bits = int(self._max_edits.max()).bit_length() + 1

        self._slot_bits = min(len(self._chars).bit_length() + 4, 22)
        positions = concat_ranges(offsets[:-1], sizes - self._q + 1)
        slots = self._slots(self._chars)[positions]
        self._positions = positions[np.argsort(slots, kind="stable")]
        self._slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._slot_starts = lengths_to_offsets(self._slot_sizes).astype(np.int32)
        self._slot_used = self._slot_sizes > 0

    def search(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text, item, start, stop, edits) per segment match, as positions in ``chars``. May yield duplicates."""
        pending, n_pending = [], 0
        for text_pos, item_pos in self._hits(chars):
            for shift in (0, 1 << (self._band_bits - 1)):
                pending.append(self._dense_bands(text_pos, item_pos, shift, offsets))
                n_pending += pending[-1].shape[1]
            if n_pending >= _ALIGNMENTS_AT_ONCE:
                yield from self._verify(np.hstack(pending), chars, offsets)
                pending, n_pending = [], 0
        if n_pending:
            yield from self._verify(np.hstack(pending), chars, offsets)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions only add false-positive hits."""
        grams = uint64_windows((chars ^ chars >> 8).astype(np.uint8)) << np.uint64(
            8 * (MAX_Q - self._q)
        )
        grams ^= grams >> 32
        grams *= HASH_MULTIPLIER
        grams >>= 64 - self._slot_bits
        return grams.view(np.int64)

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams, in text chunks that overlap by a full match length."""
        slots = self._slots(chars)
        text_pos = np.flatnonzero(self._slot_used.take(slots))
        slots = slots[text_pos]
        sizes = self._slot_sizes.take(slots)
        hit_offsets = lengths_to_offsets(sizes)
        chunk_starts = np.searchsorted(
            hit_offsets, np.arange(0, hit_offsets[-1], _HITS_AT_ONCE)
        )
        for start, stop in pairwise(np.unique([*chunk_starts, len(text_pos)])):
            chunk = slice(
                start, np.searchsorted(text_pos, text_pos[stop - 1] + 2 * self._longest)
            )
            posting_idx = concat_ranges(
                self._slot_starts.take(slots[chunk]), sizes[chunk]
            )
            yield np.repeat(text_pos[chunk], sizes[chunk]), self._positions.take(
                posting_idx
            )

    def _dense_bands(
        self,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        shift: int,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return candidates that meet the lemma's bound, as three rows: text, segment and band start in the text."""
        bits = self._band_bits
        bias = len(self._chars) + shift
        diag_mask = (1 << bits) - 1
        pos_mask = (1 << _POSITION_BITS) - 1

        def pack_key(band: np.ndarray, position: np.ndarray) -> np.ndarray:
            return (band << _POSITION_BITS | position) << bits

        diagonal = text_pos - item_pos + bias
        hits = pack_key(diagonal >> bits, item_pos) | diagonal & diag_mask
        hits.sort()
        last_hits = hits[self._fewest_hits - 1 :]
        clusters = np.flatnonzero(
            last_hits - hits[: len(last_hits)] < self._longest << bits
        )
        band, first_pos = (
            hits[clusters] >> (bits + _POSITION_BITS),
            hits[clusters] >> bits & pos_mask,
        )
        text = (
            np.searchsorted(
                offsets,
                (band << bits) + (hits[clusters] & diag_mask) - bias + first_pos,
                "right",
            )
            - 1
        )

        # Segments that cover a cluster of hits become candidates. Their hits are then counted exactly.
        first_segment = np.searchsorted(
            self._last_gram, last_hits[clusters] >> bits & pos_mask
        )
        n_covering = np.maximum(
            np.searchsorted(self._start, first_pos, "right") - first_segment, 0
        )
        shape = (int(band.max(initial=0)) + 1, len(self._start), len(offsets))
        candidates = (
            np.repeat(band, n_covering),
            concat_ranges(first_segment, n_covering),
            np.repeat(text, n_covering),
        )
        band, segment, text = np.unravel_index(
            np.unique(np.ravel_multi_index(candidates, shape)), shape
        )
        start = pack_key(band, self._start[segment])
        stop = pack_key(band, self._last_gram[segment] + 1)
        has_min_hits = (
            np.searchsorted(hits, stop) - np.searchsorted(hits, start)
            >= self._min_hits[segment]
        )
        return np.stack([text, segment, (band << bits) - bias + self._start[segment]])[
            :, has_min_hits
        ]

    def _verify(self, regions: np.ndarray, chars: np.ndarray, offsets: np.ndarray):
        for text, segment, base in np.array_split(
            regions, max(regions.shape[1] // _ALIGNMENTS_AT_ONCE, 1), axis=1
        ):
            low = offsets[text]
            high = offsets[text + 1]
            lengths = self._length[segment]
            positions = (
                base + np.arange(lengths.max() + (1 << self._band_bits))[:, None]
            )
            windows = chars.take(positions, mode="clip") * (
                (low <= positions) & (positions < high)
            )
            patterns = self._chars.take(
                self._start[segment] + np.arange(lengths.max())[:, None], mode="clip"
            )
            edits, start, stop = compute_banded_alignment(
                patterns, lengths, windows, self._max_edits[segment]
            )
            alignments = np.stack(
                [
                    text,
                    self._item[segment],
                    *np.clip([base + start, base + stop], low, high),
                    edits,
                ]
            )
            yield from map(
                tuple, alignments[:, edits <= self._max_edits[segment]].T.tolist()
            )


def compute_banded_alignment(
    patterns: np.ndarray,
    lengths: np.ndarray,
    windows: np.ndarray,
    max_edits: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each pattern's minimum edit distance to a substring of its window, and that substring's start and stop.

    Patterns and windows are stored as columns, and the band width is the difference between their row counts.
    Each cell encodes ``edits * width + start``, which tracks the start of the best path along with its cost.
    Costs never decrease along a path, so a pattern is pruned once all its cells exceed its ``max_edits``. It is then
    reported with an edit distance greater than its length.
    """
    width = len(windows) - len(patterns)
    n_patterns = patterns.shape[1]
    pruned_cost = (len(patterns) + 1) * width
    diagonals = np.arange(width, dtype=np.min_scalar_type(pruned_cost + width * width))[
        :, None
    ]
    edit_cost = diagonals.dtype.type(width)
    cells = np.repeat(diagonals, n_patterns, axis=1)
    last_row = np.full_like(cells, pruned_cost)
    active = np.arange(n_patterns)
    for n_aligned in range(1, len(patterns) + 1):
        next_row = cells + edit_cost * (windows[:width] != patterns[0])
        np.minimum(next_row[:-1], cells[1:] + edit_cost, out=next_row[:-1])
        # Any gap length is a sum of powers of two, so these steps cover all gaps.
        for gap in (1 << power for power in range((width - 1).bit_length())):
            np.minimum(
                next_row[gap:], next_row[:-gap] + gap * edit_cost, out=next_row[gap:]
            )
        cells = next_row
        patterns = patterns[1:]
        windows = windows[1:]
        if len(finished := np.flatnonzero(lengths[active] == n_aligned)):
            last_row[:, active[finished]] = cells[:, finished]
        if n_aligned % _CUTOFF_CHECK_INTERVAL == 0:
            viable = np.flatnonzero(cells.min(axis=0) // edit_cost <= max_edits[active])
            if not len(viable):
                break
            if 4 * len(viable) < 3 * len(active):
                active = active[viable]
                cells = cells.take(viable, axis=1)
                patterns = patterns.take(viable, axis=1)
                windows = windows.take(viable, axis=1)
    edits, start = np.divmod(last_row.min(axis=0).astype(np.int64), width)
    return edits, start, lengths + last_row.argmin(axis=0)
