"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, create_df, get_query_plan
from tillroll.llm import near_duplicates
from tillroll.llm.components import connected_components
from tillroll.llm.hyperminhash import (
    estimate_jaccard,
    may_reach_threshold,
    build_shingle_sets,
    compute_sketches,
)
from tillroll.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillroll.llm.near_links import SimilarityConfig


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(texts: list[str]) -> list[tuple]:
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
            > 0
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(words: list[str], seed, n_edits: int) -> str:
    edited = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        edited[position] = f"edit{position % 7}"
    return " ".join(edited)


def generate_edge_case_texts() -> list[str]:
    """Generate near-threshold clusters (with and without the original), a chain, a shared passage and short texts."""
    chain = random_words("chain", 400)
    passage = random_text("passage", 60)
    texts = [
        *(
            apply_random_edits(random_words("present", 120), seed, seed % 8)
            for seed in range(110)
        ),
        *(
            apply_random_edits(random_words("absent", 90), seed, 2 + seed % 2)
            for seed in range(70)
        ),
        *(" ".join(chain[start : start + 74]) for start in range(0, 300, 10)),
        *(f"{passage} {random_text(seed, 5 + seed % 40)}" for seed in range(100)),
        *(" ".join(chain[:size]) for size in range(14)),
        *["A b\tC", "a B\nc ", "É b c", "é b c", " ", ""],
    ]
    return random.Random(0).sample(texts, len(texts))


def build_sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = build_shingle_sets(pa.array(texts), 5)
    return compute_sketches(hashes, offsets), np.diff(offsets)


@pytest.mark.parametrize("union", [4, 8, 40, 400, 4000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(union):
    word_lists = [
        [f"w{pair_id}-{position}" for position in range(union + 4)]
        for pair_id in range(150)
    ]
    a, size_a = build_sketches([" ".join(words) for words in word_lists])
    b, size_b = build_sketches([" ".join(words[union // 4 :]) for words in word_lists])
    assert (a == b)[:, :255].reshape(-1, 51, 5).all(axis=2).any(axis=1).all()
    assert may_reach_threshold(a, b, size_a, size_b, 0.75).all()
    assert estimate_jaccard(a, b, size_a, size_b)[0].mean() == pytest.approx(
        0.75, abs=0.01
    )


def test_jaccard_estimate_corrects_for_collisions_between_disjoint_sets():
    registers, sizes = build_sketches(
        [
            " ".join(f"w{doc_id}-{position}" for position in range(3000))
            for doc_id in range(200)
        ]
    )
    a, b = np.triu_indices(len(sizes), 1)
    uncorrected = (registers[a] == registers[b]).mean()
    assert (
        abs(estimate_jaccard(registers[a], registers[b], sizes[a], sizes[b])[0].mean())
        < uncorrected / 5
    )
    assert not may_reach_threshold(
        registers[a], registers[b], sizes[a], sizes[b], 0.75
    ).any()


@pytest.mark.parametrize("edges_per_salt", [50_000, 50])
def test_connected_components_of_chain_and_hubs_with_and_without_salting(
    spark, edges_per_salt
):
    chain = random.Random(1).sample(range(20), 20)
    high_hub = [(999, leaf) for leaf in range(100, 400)]
    middle_hub = [(leaf, 1200) for leaf in range(1000, 1400)]
    edges = [
        *zip(chain, chain[1:]),
        *high_hub,
        *middle_hub,
        (999, 100),
        (50, 50),
        (51, None),
    ]
    roots_df = connected_components(
        create_df(spark, "node bigint, other bigint", edges), edges_per_salt
    )
    nodes_by_root = {
        0: range(1, 20),
        100: [*range(101, 400), 999],
        1000: range(1001, 1400),
    }
    assert_same_rows(
        roots_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


@pytest.mark.parametrize("tile_size", [1000, 12])
def test_clusters_match_brute_force_with_and_without_bucket_splitting(spark, tile_size):
    texts = generate_edge_case_texts()
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(tile_size=tile_size)
    )
    assert_same_rows(clusters_df, brute_force_components(texts))


def test_candidate_pairs_are_bounded_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    original_verify = near_duplicates.verified_links
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "verified_links", count_and_verify)
    near_duplicate_texts = [f"{random_text('near', 100)} copy{i}" for i in range(1500)]
    shared_passage_texts = [
        f"{random_text('shared', 60)} {random_text(seed, 25)}" for seed in range(1500)
    ]
    borderline_texts = [
        apply_random_edits(random_words("original", 130), seed, seed % 9)
        for seed in range(1500)
    ]
    texts = (
        near_duplicate_texts
        + shared_passage_texts
        + [random_text("exact")] * 1500
        + borderline_texts
    )
    clusters_df = find_near_duplicates(documents(spark, enumerate(texts)))
    retained_rows = clusters_df.filter("kept AND doc_id <= 4500").collect()
    assert sorted(row.doc_id for row in retained_rows) == [0, *range(1500, 3001), 4500]
    n_leader_pairs, n_tile_pairs = pair_counts
    assert n_leader_pairs < 5 * len(texts) and n_tile_pairs < 100


def test_handles_edge_case_rows(spark):
    duplicates = [
        (9, LONG_TEXT + " more"),
        (10, random_text(7)),
        (11, random_text(8).upper().replace("É", "é").replace("Ü", "ü")),
    ]
    clusters_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    )
    assert_same_rows(
        clusters_df.drop("n_shingles"),
        [
            *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 6, 6, 11)),
            *[(5, 5, False), (9, 4, False), (10, 6, False), (None, 11, False)],
        ],
    )


def test_deduplication_shuffles_documents_once(spark):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [
                (1, random_text(1)),
                (1, random_text(1)),
                (2, random_text(1)),
                (3, random_text(3)),
            ],
        )
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(?:document|first)#",
                get_query_plan(deduplicated_df),
            )
        )
        == 1
    )
    assert_same_rows(deduplicated_df, [(1, random_text(1)), (3, random_text(3))])


def test_rejects_config_with_high_miss_probability():
    assert SimilarityConfig().miss_probability < 1.1e-6
    with pytest.raises(ValueError, match="band_rows"):
        SimilarityConfig(min_percent=50)
