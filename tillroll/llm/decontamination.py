"""Benchmark decontamination: find documents that contain an exact or approximate match of a benchmark passage.

Both sides are case-folded, and each run of punctuation and whitespace is collapsed to one space. The benchmark is
indexed in blocks of bounded size, and each block takes one pass over the full texts without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.qgram_filter import MatchRule, QGramIndex
from tillroll.llm.spans import casefold_code_points
from tillroll.llm.tasks import store, sanitise_text, with_text_columns

BLOCK_CHARS = 2_000_000
_SPACE = 0x20


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """For each row of ``docs``, return doc_id, contaminated and the ``passages`` matching ``benchmark`` (item_id, text).

    A passage merges the overlapping matches of one item. It has item_id, start and stop (zero-based code point offsets
    in the document) and edits (the edit distance of its closest segment). Rows are searched independently, so ids may
    be null or duplicated, and other columns are ignored. Null and empty texts match nothing on either side, and
    duplicate items count once.
    """
    annotated = _with_passages(
        docs.select(struct("doc_id", "text").alias("document")),
        benchmark,
        rule,
        block_chars,
    )
    is_contaminated = size("passages") > 0
    return annotated.select(
        "document.doc_id",
        is_contaminated.alias("contaminated"),
        sort_array("passages").alias("passages"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows that contain no benchmark passage, with all columns unchanged."""
    annotated = _with_passages(
        docs.select(struct("*").alias("document")), benchmark, rule, block_chars
    )
    return annotated.filter(size("passages") == 0).select("document.*")


def _with_passages(
    nested_docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    items = benchmark.select("item_id", sanitise_text("text").alias("text"))
    passages_type = f"array<struct<item_id: {items.dtypes[0][1]}, start: bigint, stop: bigint, edits: bigint>>"
    annotated = nested_docs.withColumn("passages", array().cast(passages_type))
    for block_idx, block in enumerate(_partition_benchmark(items, block_chars)):
        # Materialise between passes so that a task never holds the indexes of several blocks.
        previous = store(annotated, "searched") if block_idx else annotated
        block_matches = with_text_columns(
            previous,
            _BenchmarkBlock(block, rule).passages,
            f"found {passages_type}",
            "document.text",
        )
        annotated = block_matches.select(
            "document", concat("passages", "found").alias("passages")
        )
    return annotated


def _partition_benchmark(
    items: DataFrame, block_chars: int, modulus: int = 1, remainder: int = 0
) -> Iterator[pa.Table]:
    """Recursively bisect the items by hash until each partition has at most ``block_chars`` characters or one item."""
    partition = items.filter(
        pmod(xxhash64("item_id", "text"), lit(modulus)) == remainder
    ).distinct()
    n_items, n_chars = partition.agg(count("*"), F.sum(length("text") + 1)).first()
    if n_items > 1 and n_chars > block_chars:
        yield from _partition_benchmark(items, block_chars, 2 * modulus, remainder)
        yield from _partition_benchmark(
            items, block_chars, 2 * modulus, remainder + modulus
        )
    elif n_items:
        yield partition.toArrow()


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items. Only the raw items are sent to a task, which builds the indexes lazily."""

    items: pa.Table
    rule: MatchRule

    def passages(self, texts: pa.Array) -> list[pa.Array]:
        chars, offsets, to_source_offset = _normalise(texts)
        matches = (
            (text_idx, item_indices[item_idx], start, stop, edits)
            for item_indices, index in self._indexes
            for text_idx, item_idx, start, stop, edits in index.search(chars, offsets)
        )
        text_idx, item_idx, start, stop, edits = (
            np.array(_merge_overlapping_matches(sorted(matches)), np.int64)
            .reshape(-1, 5)
            .T
        )
        fields = [
            self.items["item_id"].combine_chunks().take(item_idx),
            to_source_offset(text_idx, start),
            to_source_offset(text_idx, stop - 1) + 1,
        ]
        passages = pa.StructArray.from_arrays(
            [*fields, edits], ["item_id", "start", "stop", "edits"]
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(texts) + 1)), passages
            )
        ]

    @cached_property
    def _indexes(self) -> list[tuple[list[int], QGramIndex]]:
        """One index per q-gram length, so that a few short items don't weaken the filter for the rest."""
        chars, offsets, _ = _normalise(self.items["text"].combine_chunks())
        by_gram_length = defaultdict(dict)
        for item_idx, item in enumerate(np.split(chars, offsets[1:-1])):
            item = item[:-1] if len(item) and item[-1] == _SPACE else item
            if len(item) >= self.rule.min_item_chars:
                by_gram_length[self.rule.gram_length(len(item))][item_idx] = item
        return [
            (list(items), QGramIndex(list(items.values()), self.rule))
            for items in by_gram_length.values()
        ]


def _normalise(texts: pa.Array):
    """Return the normalised characters, the per-text offsets and a function that maps positions back to the source.

    The function takes (text index, position in the normalised characters) and returns the original code point offset.
    """
    chars, offsets = casefold_code_points(texts)
    in_word = chars != 0
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    source_indices = np.flatnonzero(in_word | follows_word[:-1])
    return (
        np.maximum(chars[source_indices], _SPACE),
        np.searchsorted(source_indices, offsets),
        lambda text_idx, pos: source_indices[pos] - offsets[text_idx],
    )


def _merge_overlapping_matches(matches: list[tuple]) -> list[tuple]:
    passages = []
    for text_idx, item_idx, start, stop, edits in matches:
        if (
            passages
            and passages[-1][:2] == (text_idx, item_idx)
            and start <= passages[-1][3]
        ):
            _, _, start, prev_stop, prev_edits = passages.pop()
            stop = max(stop, prev_stop)
            edits = min(edits, prev_edits)
        passages.append((text_idx, item_idx, start, stop, edits))
    return passages
