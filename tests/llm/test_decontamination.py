"""Tests that the q-gram filter and banded alignment find the same matches as a full alignment of every segment."""

import random

import numpy as np
import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan
from tillroll.llm import qgram_filter
from tillroll.llm.decontamination import drop_contaminated, find_benchmark_passages
from tillroll.llm.qgram_filter import MatchRule, QGramIndex
from tillroll.llm.spans import lengths_to_offsets

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    random_text(f"item {i}", n_words) for i, n_words in enumerate([40, 40, 40, 6])
]


def code_points(text: str) -> np.ndarray:
    return np.array([*map(ord, text)], np.uint32)


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    chars = code_points(text)
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets)
    for char in code_points(pattern):
        row = np.minimum(
            row + 1, np.concatenate([[row[0] + 1], row[:-1] + (chars != char)])
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    chars = list(text)
    edit_ops = rng.choice([[(0, "x")], [(1, "")], [(0, "x"), (1, ""), (1, "y")]])
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(chars)), rng.choice(edit_ops)
        chars[pos : pos + n_deleted] = inserted
    return "".join(chars)


@pytest.fixture
def benchmark(spark):
    edge_case_items = [(0, BENCHMARK_ITEMS[0]), (7, None), (8, ""), (9, "ka")]
    return create_df(
        spark,
        "item_id bigint, text string",
        [*enumerate(BENCHMARK_ITEMS), *edge_case_items],
    )


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(40, 20, 0.2), MatchRule(30, 30, 0.0)]
)
def test_qgram_search_matches_brute_force(rule, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 300)
    monkeypatch.setattr(qgram_filter, "_ALIGNMENTS_AT_ONCE", 50)
    rng = random.Random(4)
    items = [
        random_text(seed, 40)[:size] for seed, size in enumerate([30, 57, 80, 111])
    ] + ["ab" * 45]
    texts = [""]
    for i in range(150):
        item = items[i % len(items)]
        edited_item = apply_random_edits(
            item, rng.randint(0, int(len(item) * (rule.error_rate * 1.6 + 0.02))), rng
        )
        texts.append(
            random_text(f"{i}<", i % 3 * 9)
            + edited_item
            + random_text(f"{i}>", i % 2 * 9)
        )
    texts += [items[2][:40], items[2][40:]]

    expected = {}
    for item_idx, item in enumerate(items):
        segments = [
            item[start : start + rule.segment_chars]
            for start in rule.segment_starts(len(item))
        ]
        for text_idx, text in enumerate(texts):
            if (
                edits := min(
                    substring_edit_distance(segment, text) for segment in segments
                )
            ) <= rule.max_edits(len(item)):
                expected[text_idx, item_idx] = edits

    actual = {}
    index = QGramIndex([*map(code_points, items)], rule)
    for text_idx, item_idx, _, _, edits in index.search(
        code_points("".join(texts)), lengths_to_offsets([*map(len, texts)])
    ):
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    assert actual == expected and 50 < len(actual) < len(texts)


@pytest.mark.parametrize("block_chars", [1_000_000, 600])
def test_locates_passages_ignoring_case_and_punctuation(spark, benchmark, block_chars):
    noisy_item = BENCHMARK_ITEMS[0].upper().replace(" ", "!! \n")
    texts = [
        f"\U0001f600 {noisy_item}.",
        f"{BENCHMARK_ITEMS[3]} {LONG_TEXT} {BENCHMARK_ITEMS[1]}",
        f"{random_text(1)} {apply_random_edits(BENCHMARK_ITEMS[2][50:170], 5, random.Random(0))} {random_text(2)}",
        f"{random_text(3)} {BENCHMARK_ITEMS[2][:50]} {random_text(4)}",
    ]
    docs = documents(spark, enumerate(texts))
    rows = sorted(
        find_benchmark_passages(docs, benchmark, block_chars=block_chars).collect()
    )
    assert [row.contaminated for row in rows] == [True, True, True, False]
    assert rows[0].passages == [(0, 2, 2 + len(noisy_item), 0)]
    assert rows[1].passages == [
        (1, len(texts[1]) - len(BENCHMARK_ITEMS[1]), len(texts[1]), 0),
        (3, 0, len(BENCHMARK_ITEMS[3]), 0),
    ]
    assert [passage.item_id for passage in rows[2].passages] == [2]


def test_keeps_edge_case_rows_without_shuffle(spark, benchmark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (6, BENCHMARK_ITEMS[1]), (None, BENCHMARK_ITEMS[2])],
        )
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert "Exchange" not in get_query_plan(clean_df)
    assert [tuple(row[:2]) for row in clean_df.collect()] == EDGE_CASE_ROWS
    assert_columns_unchanged(clean_df, docs)
    assert find_benchmark_passages(docs, benchmark).filter("contaminated").count() == 2
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_alignment_is_pruned_only_when_max_edits_exceeded():
    pattern = BENCHMARK_ITEMS[0][:80]
    texts = [f"---{'#' * 8}{pattern[8:]}", *["#"] * 3]
    patterns = np.stack([code_points(pattern)] * 4, axis=1)
    windows = np.stack([code_points(text.ljust(112, "#")) for text in texts], axis=1)
    edits, _, stop = qgram_filter.compute_banded_alignment(
        patterns, np.full(4, 80), windows, np.full(4, 8)
    )
    assert edits.tolist() == [8, 81, 81, 81] and stop[0] == 83
