"""Split texts into pieces that can be tokenized independently, so that repeated pieces are processed only once."""

import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillroll.llm.spans import is_space, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger slices benefit more from piece deduplication.
PIECE_SLICE_BYTES = 2 << 20
MAX_CACHED_PIECES = 340_000
MAX_CACHED_PIECE_CHARS = 32

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# Tokenizer steps that never merge a word with the whitespace or punctuation that follows it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(tokenizer_dir, name))


def supports_word_splitting(config: dict) -> bool:
    """Return whether splitting is known to preserve the tokenizer's output. If not, it must be given whole texts."""
    pre_tokenizer = next(
        iter(_get_stage_steps(config["pre_tokenizer"], "pretokenizers")), {}
    )
    return (
        any(
            supported.items() <= pre_tokenizer.items()
            for supported in _WORD_PRE_TOKENIZERS
        )
        and all(
            step in _WORDWISE_NORMALISERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and all(map(is_plain_token, config["added_tokens"]))
        and not any(
            re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in config["added_tokens"]
        )
    )


def is_plain_token(added_token: dict) -> bool:
    """Return whether an added token is matched literally, regardless of the surrounding text."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def split_into_pieces(
    texts: pa.Array, split_words: bool
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split and dictionary-encode texts. Return the distinct pieces, flat piece indices and per-text index offsets.

    With ``split_words``, a piece ends where whitespace begins, and between an ASCII letter and any of ``.,;:!?``.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_words:
        space_mask = is_space(data)
        lowercase = data | 0x20
        # The second-to-last byte of every non-ASCII whitespace character is one of these.
        prev = data[:-1]
        may_be_space = space_mask.copy()
        may_be_space[1:] |= (
            (prev == 0xC2) | (prev == 0x9A) | (prev == 0x80) | (prev == 0x81)
        ) & (data[1:] >= 0x80)
        is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
        is_boundary[1:-1] = (space_mask[1:] & ~may_be_space[:-1]) | (
            is_letter[:-1] & _IS_PUNCTUATION.take(data[1:])
        )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct_pieces, pieces.indices.to_numpy(), np.searchsorted(bounds, offsets)


class PieceCache:
    """A bounded cache for a function that processes batches of pieces.

    When full, it evicts the newest third of its entries. This makes room for new pieces while retaining frequent
    ones, which tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable],
        capacity: int = MAX_CACHED_PIECES,
    ):
        self._compute, self._capacity = compute, capacity
        self._known = {}

    def __call__(self, pieces: list[str]) -> list:
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        uncached_pieces = [pieces[i] for i in miss_indices]
        for i, piece, result in zip(
            miss_indices, uncached_pieces, self._compute(uncached_pieces), strict=True
        ):
            results[i] = result
            if (
                len(piece) <= MAX_CACHED_PIECE_CHARS
                and len(self._known) < self._capacity
            ):
                self._known[piece] = result
        if len(self._known) == self._capacity:
            for _ in range(self._capacity // 3):
                self._known.popitem()
        return results


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
