"""Detection of spelling variants of the same name, each of which would otherwise get its own key."""

import unicodedata
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, min_by, regexp_replace, struct, trim

from tillroll.operators.reshape import unpivot_columns

NAME_COLUMNS = ("branch", "city", "product_line")


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Find spellings that share a ``match_key`` within a column, along with their canonical ``merged_name``.

    The key is the name normalised to Unicode NFKC and lowercased, with whitespace collapsed to single spaces and
    trimmed. The canonical name is the most frequent spelling, with ties broken by ascending code point order.
    """

    # Spark has no Unicode normalisation function. Only distinct spellings are sent to Python, never the full rows.
    def normalise_variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                folded=[
                    unicodedata.normalize("NFKC", name).lower()
                    for name in batch["variant"]
                ]
            )

    counts_df = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    spellings_df = counts_df.toDF("column_name", "variant", "n_rows").mapInPandas(
        normalise_variants,
        "column_name string, variant string, n_rows bigint, folded string",
    )
    keyed_df = spellings_df.withColumn(
        "match_key", trim(regexp_replace("folded", r"\p{IsWhite_Space}+", " "))
    )
    window = Window.partitionBy("column_name", "match_key")
    merged_name = (
        min_by("variant", struct(-col("n_rows"), "variant"))
        .over(window)
        .alias("merged_name")
    )
    n_variants = count("*").over(window).alias("n_variants")
    variants_df = keyed_df.select(
        "column_name", "variant", "match_key", merged_name, "n_rows", n_variants
    )
    return variants_df.where("n_variants > 1")
