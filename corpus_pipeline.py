"""Build training tokens from raw documents: drop toxic, duplicate and contaminated texts, mix sources, and tokenise.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage but the last
returns the retained rows with the input columns unchanged, regardless of their names. See the underlying operators
for how nulls, ties and duplicates are handled. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import corpus, mixing
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.tasks import store
from tillroll.llm.toxicity import drop_toxic
from tillroll.session import build_session
from tillroll.sources.scratch import clear_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null and empty texts have no toxic terms."""
    return drop_toxic(docs, corpus.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group and deduplicate identical rows. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix plan. Null is treated as its own source."""
    return mixing.apply_mix(
        docs,
        corpus.build_production_mix_plan(mixing.compute_document_sizes(docs)),
        corpus.MIX_BUDGET,
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, even duplicates, to a token store and read back locations and checksums. Null text is empty."""
    return corpus.write_and_check_tokens(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, materialising each result as Parquet for the next stage.

    Tokens are written to the new directory ``output`` (default: scratch space). Returns one row per document written.
    """
    docs = corpus.read_table_parallel(spark, sf_dir, "documents")
    *selection_stages, (last_name, last_stage) = STAGES
    for name, stage in selection_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return store(last_stage(spark, docs, sf_dir, output), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token store"
    )
    args = parser.parse_args()
    spark = build_session()
    try:
        written_df = run(spark, args.corpus, args.output)
        written_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
