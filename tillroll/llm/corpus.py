"""Corpus table readers, and the production settings shared by the corpus queries and pipeline.

A corpus directory contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillroll.llm import mixing
from tillroll.llm.pieces import tokenizer_path
from tillroll.llm.token_store import TokenStore
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity
from tillroll.sources.folders import hadoop_path
from tillroll.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
TOXIC_GRADES = 2
OUTPUT_TOKENIZER = "byte_bpe_50k.json"
EOD_TOKEN_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_table_parallel(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file so it isn't processed by one task."""
    file_system, path = hadoop_path(spark, f"{corpus_dir}/{name}.parquet")
    df = read_table(spark, corpus_dir, name)
    status = file_system.getFileStatus(path)
    if status.isFile() and status.getLen() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, graded 0 (clean), 1 (toxic) and 2 (heavily toxic)."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    return fit_toxicity(docs, labels, grade="toxic", top_grade_parts=TOXIC_GRADES)


def build_production_mix_plan(sizes: DataFrame) -> DataFrame:
    """Build the production data mix plan from document sizes."""
    return mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_REPEATS,
    )


def write_and_check_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a token store, by default to a scratch directory, and read back doc_id, start, n_tokens and ids_crc32."""
    output_dir = output_dir or scratch_folder(docs.sparkSession, "tokens")
    token_store = TokenStore.write(
        docs, output_dir, tokenizer_path(OUTPUT_TOKENIZER), EOD_TOKEN_ID
    )
    return token_store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
