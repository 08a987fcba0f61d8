"""Tests that token counts and stored tokens match the tokenizers library's output for full texts."""

import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import NO_COALESCE_CONF, create_df, get_query_plan, settings
from tillroll.llm.addressable_codes import CodeReader, encode
from tillroll.llm.pieces import PieceCache, supports_word_splitting, tokenizer_path
from tillroll.llm.token_counts import TokenCounter, count_merges, with_token_counts
from tillroll.llm.token_store import TextEncoder, TokenStore

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000\u200b",
    *"aZé.,!?':;|<>-_1²\0İΣßǅ中\u0301\u0338\U0001f600",
    *[
        "  ",
        "'s",
        "'LL",
        "word",
        "ΟΔΟΣ",
        "e\u0301",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "...",
        "»",
    ],
]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(6000)
    ]
    return [
        *random_texts,
        "a" * 20_001,
        "ab" * 9000 + " " * 500,
        random_text(0, 3000).replace(" ", ""),
    ]


def load_tokenizer_definition(name: str, **overrides) -> str:
    return json.dumps(
        json.loads(Path(tokenizer_path(name)).read_text(encoding="utf-8")) | overrides
    )


def reference_token_ids(definition: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        (BYTE_BPE, {}),
        (WORD_BPE, {}),
        (BYTE_BPE, {"normalizer": {"type": "Prepend", "prepend": "_"}}),
    ],
)
def test_piecewise_counts_and_ids_match_reference_tokenizer(name, changes):
    definition = load_tokenizer_definition(name, **changes)
    texts = generate_edge_case_texts()
    assert supports_word_splitting(json.loads(definition)) == (not changes)
    expected = reference_token_ids(definition, texts)
    assert TokenCounter(definition).count_texts(pa.array(texts)).tolist() == [
        len(ids) for ids in expected
    ]
    tokens, lengths = TextEncoder(definition).encode(pa.array(texts), end_id=2)
    assert [ids.tolist() for ids in np.split(tokens, np.cumsum(lengths)[:-1])] == [
        [*ids, 2] for ids in expected
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_cache_returns_correct_results_after_eviction():
    cache_misses = []
    length_cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or map(len, pieces), capacity=6
    )
    for start in range(0, 40, 4):
        pieces = ["often", *("x" * size for size in range(start, start + 4))]
        assert length_cache(pieces) == [len(piece) for piece in pieces]
    assert cache_misses.count("often") == 1


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        tokenizer_path(WORD_BPE),
    )
    assert "Exchange" not in get_query_plan(counts_df)
    expected = reference_token_ids(
        load_tokenizer_definition(WORD_BPE), [text for _, text in EDGE_CASE_ROWS]
    )
    assert [row.n_tokens for row in counts_df.select("n_tokens").collect()] == [
        len(ids) for ids in expected
    ]
    assert with_token_counts(documents(spark, []), tokenizer_path(WORD_BPE)).isEmpty()


@pytest.mark.parametrize(
    ("size", "n_distinct"),
    [(0, 1), (1, 1), (512, 256), (1025, 257), (300_001, 200_000)],
)
def test_codes_round_trip_for_any_range(size, n_distinct):
    rng = np.random.default_rng(size)
    values = rng.permutation(np.arange(size) % n_distinct * 3).astype(np.uint32)
    reader = CodeReader(pa.BufferReader(b"before" + encode(values)), offset=6)
    assert len(reader) == size and (reader.between(0, size) == values).all()
    for start, stop in np.sort(rng.integers(0, size + 1, (30, 2))).tolist():
        assert (reader.between(start, stop) == values[start:stop]).all()
    assert all(
        reader[position] == values[position]
        for position in range(0, size, 1 + size // 1100)
    )
    with pytest.raises(IndexError):
        reader[size]


def test_frequent_tokens_have_short_codes_and_random_access_reads_few_bytes():
    class CountingFile:
        n_bytes = 0

        def read_at(self, n_bytes: int, offset: int) -> bytes:
            self.n_bytes += n_bytes
            return encoded[offset : offset + n_bytes]

    values = 50_000 - np.random.default_rng(0).zipf(1.3, 1_000_000) % 50_000
    encoded, file = encode(values), CountingFile()
    assert len(encoded) < 1.5 * len(values)
    reader = CodeReader(file)
    rarest_position = int(values.argmin())
    file.n_bytes = 0
    assert reader[rarest_position] == values[
        rarest_position
    ] and file.n_bytes <= 3 + 2 * (64 + 4)


def test_token_store_writes_all_rows_in_id_order_and_supports_random_access(
    spark, tmp_path
):
    descending_rows = [
        (doc_id, random_text(doc_id, 9000)) for doc_id in range(-10, -400, -1)
    ]
    rows = [*EDGE_CASE_ROWS, *descending_rows, (2**63 - 1, "<|endoftext|>")]
    docs = with_conflicting_columns(documents(spark, rows))
    store_dir = str(tmp_path / "tok ens")
    with settings(spark, NO_COALESCE_CONF):
        store = TokenStore.write(
            docs, store_dir, tokenizer_path(BYTE_BPE), end_id=2, shard_tokens=1000
        )
    assert store.index().count() > 8

    # A lost executor may leave an orphaned shard that is not in the index.
    (tmp_path / "tok ens" / "shards" / "0000000-0000-lost.dac").write_bytes(
        b"half written"
    )
    stored_rows = (
        TokenStore(spark, store_dir).documents().toArrow().sort_by("start").to_pylist()
    )
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id),
        None,
    ]
    assert [row["start"] for row in stored_rows] == list(
        accumulate((row["n_tokens"] for row in stored_rows[:-1]), initial=0)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    token_arrays = [np.frombuffer(row["ids"], "<u4") for row in stored_rows]
    assert all(ids[-1] == 2 for ids in token_arrays)
    texts = [
        tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False)
        for ids in token_arrays
    ]
    assert {(row["doc_id"], text) for row, text in zip(stored_rows, texts)} == {
        (doc_id, text or "") for doc_id, text in rows
    }

    corpus = np.concatenate(token_arrays)
    valid_positions = [*range(0, len(corpus), 99_991), len(corpus) - 1]
    invalid_positions = [-1, len(corpus), None]
    tokens_df = store.tokens_at(
        create_df(
            spark,
            "position bigint",
            [(position,) for position in valid_positions + invalid_positions],
        )
    )
    assert dict(tokens_df.collect()) == {
        position: corpus[position] for position in valid_positions
    } | dict.fromkeys(invalid_positions)
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, store_dir, tokenizer_path(BYTE_BPE), end_id=2)
