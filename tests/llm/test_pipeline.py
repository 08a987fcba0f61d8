"""End-to-end pipeline tests on a small synthetic corpus with injected cases, edge-case rows and conflicting columns."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df
from tillroll.llm import corpus, queries
from tillroll.llm.pieces import tokenizer_path
from tillroll.llm.token_store import TokenStore

CLEAN_ROWS = [(doc_id, random_text(doc_id)) for doc_id in range(100, 300)]
# The toxic words are synthetic placeholders.
TOXIC_ROWS = [
    (doc_id, f"{random_text(doc_id)} qrawx fwoqq") for doc_id in range(300, 340)
]
DUPLICATE_ROWS = [(400, random_text(100)), (401, random_text(101) + " again")]
CONTAMINATED_ROWS = [(402, f"{random_text(402)} {random_text('item', 30)}")]
ROWS = [*EDGE_CASE_ROWS, *CLEAN_ROWS, *TOXIC_ROWS, *DUPLICATE_ROWS, *CONTAMINATED_ROWS]


def write_corpus(spark, data_dir, rows, labels, benchmark_items) -> str:
    rows_with_source = [
        (doc_id, text, doc_id and ("long" if doc_id == 4 else f"s{doc_id % 4}"))
        for doc_id, text in rows
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_df(
                spark, "doc_id bigint, text string, source string", rows_with_source
            )
        ),
        "labels": create_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": create_df(spark, "item_id bigint, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS[::2]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS[::2]
    ]
    data_dir = write_corpus(
        spark, tmp_path, ROWS, labels, [(1, random_text("item", 30))]
    )
    stage_outputs = {}
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df, name: stage_outputs.setdefault(name, original_store(df, name)),
    )
    output_rows = corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "tokens")
    ).collect()

    assert list(stage_outputs) == [name for name, _ in corpus_pipeline.STAGES]
    id_counts = [Counter(doc_id for doc_id, _ in ROWS)]
    for stage_df in list(stage_outputs.values())[:4]:
        assert_columns_unchanged(
            stage_df, corpus.read_table(spark, data_dir, "documents")
        )
        id_counts.append(
            Counter(row.doc_id for row in stage_df.select("doc_id").collect())
        )
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [[doc_id for doc_id, _ in TOXIC_ROWS], [5, 400, 401], [402]]
    assert set(id_counts[4]) <= set(id_counts[3]) and all(
        id_counts[4][doc_id] == 2 for doc_id, _ in CLEAN_ROWS
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(corpus.OUTPUT_TOKENIZER))
    expected_docs = [
        (row.doc_id, [*tokenizer.encode(row.text or "").ids, 2])
        for row in stage_outputs["mixing"].collect()
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in output_rows
    ) == Counter(
        (doc_id, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for doc_id, tokens in expected_docs
    )
    assert TokenStore(spark, str(tmp_path / "tokens")).documents().count() == len(
        expected_docs
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.source_mix,
        queries.toxicity_grades,
        queries.benchmark_overlaps,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path, [], [], [])).collect() == []
