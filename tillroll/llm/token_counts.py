"""Count byte-pair encoding (BPE) tokens without materialising them.

A word starts as a linked list of symbols. A heap holds the adjacent pairs that can merge, lowest rank and leftmost
first. Every merge removes one symbol, so the count is the number of symbols minus the number of merges, and a word of
n symbols takes O(n log n) in the worst case. The ``tokenizers`` library only normalises and pre-tokenises the texts.
"""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillroll.llm.pieces import (
    PIECE_SLICE_BYTES,
    PieceCache,
    split_into_pieces,
    is_plain_token,
    supports_word_splitting,
)
from tillroll.llm.spans import lengths_to_offsets
from tillroll.llm.tasks import with_text_columns

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full text under a BPE tokenizer in ``tokenizers`` JSON.

    No BOS or EOS token is added, and a special token's string inside a text counts as one token. Null and empty
    texts have 0. Rows are counted independently, so ids may be null or duplicated. Only the driver reads the file.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_plain_bpe(json.loads(definition))
    return with_text_columns(
        docs,
        lambda texts: [_get_token_counter(definition).count_texts(texts)],
        "n_tokens bigint",
        slice_bytes=PIECE_SLICE_BYTES,
    )


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the merges that BPE applies to a word's symbols."""
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # None marks a symbol removed by a merge. The trailing sentinel also precedes the first symbol, at index -1.
    symbols = [*symbols, None]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols) + 1))

    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        previous = prev_idx[left]
        following = next_idx[right]
        next_idx[left], prev_idx[following] = following, left
        n_merges += 1
        if (rank := get_rank((symbols[previous], merged))) is not None:
            heappush(heap, (rank, previous))
        if (rank := get_rank((merged, symbols[following]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens using the merge rules of a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            token
            for token in model["vocab"]
            if len(token.removesuffix(self._word_end)) == 1
        }

        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._after_words = supports_word_splitting(config)
        self._count_pieces = PieceCache(lambda pieces: map(self._count_piece, pieces))

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        pieces, piece_ids, offsets = split_into_pieces(texts, self._after_words)
        counts = np.array(self._count_pieces(pieces), np.int64)
        return np.diff(lengths_to_offsets(counts[piece_ids])[offsets])

    def _count_piece(self, piece: str) -> int:
        segments = self._special.split(piece)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._find_words(self._normalise(segment)):
                symbols = [*word[:-1], word[-1:] + self._word_end]
                if not self._alphabet.issuperset(symbols):
                    symbols = [symbol for symbol in symbols if symbol in self._alphabet]
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return one counter per Python worker, so that its cache is reused across the worker's tasks."""
    return TokenCounter(definition)


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    if model.get("type") != "BPE" or not definition["pre_tokenizer"]:
        raise ValueError("token counts need a BPE model with a pre-tokenizer")
    if options := [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]:
        raise ValueError(
            f"token counts do not support the BPE options {', '.join(options)}"
        )
    if not all(map(is_plain_token, definition["added_tokens"])):
        raise ValueError(
            "token counts need added tokens that are matched exactly as written"
        )
