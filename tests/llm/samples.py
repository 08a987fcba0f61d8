"""Synthetic texts and edge-case DataFrames that every text operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ka lo mi ren tu sha bel dor é ni pu gra ost vi ze ün".split()
# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "document key node row group rest size draw origin copies passages found toxic severity probability n_tokens kept "
    "words start template rank count col a.b a`b _salt"
).split()


def random_words(seed, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed, n_words: int = 60) -> str:
    return " ".join(random_words(seed, n_words))


LONG_TEXT = random_text("long", 250_000)
# Null, empty, blank and very long texts, a duplicate row, a duplicate id with different texts, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, random_text(5)),
    (5, random_text(5)),
    (6, random_text(6)),
    (6, random_text(7)),
    (None, random_text(8)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_unchanged(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result preserves the input columns and the values added by :func:`with_conflicting_columns`."""
    assert result_df.columns == input_df.columns
    assert list(result_df.first()[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS
