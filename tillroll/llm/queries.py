"""Queries that run each text operator with its production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, sha2

from tillroll.llm import corpus, mixing
from tillroll.llm.corpus import read_table_parallel, read_table
from tillroll.llm.decontamination import find_benchmark_passages
from tillroll.llm.exact_duplicates import normalise_whitespace, find_exact_duplicates
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.main_text import with_main_text
from tillroll.llm.near_duplicates import find_near_duplicates
from tillroll.llm.pieces import tokenizer_path
from tillroll.llm.pseudo_likelihood import fit_masked_model, score_documents
from tillroll.llm.token_counts import with_token_counts
from tillroll.llm.toxicity import with_toxicity


def pseudo_likelihood_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table_parallel(spark, corpus_dir, "documents")
    return score_documents(docs, fit_masked_model(docs))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    sizes = mixing.compute_document_sizes(
        read_table_parallel(spark, corpus_dir, "documents")
    )
    return mixing.count_copies(sizes, corpus.build_production_mix_plan(sizes)).drop(
        "budget"
    )


def toxicity_grades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity flag, toxicity probability and expected severity from 0 to 2."""
    scored = with_toxicity(
        read_table_parallel(spark, corpus_dir, "documents"),
        corpus.train_toxicity_model(spark, corpus_dir),
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "expected_severity")


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of the matching text."""
    return scan_licenses(read_table_parallel(spark, corpus_dir, "documents"))


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = with_main_text(read_table_parallel(spark, corpus_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking texts that share 75% of their five-word shingles."""
    return find_near_duplicates(read_table_parallel(spark, corpus_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the match positions."""
    docs = read_table_parallel(spark, corpus_dir, "documents")
    return find_benchmark_passages(docs, read_table(spark, corpus_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group after normalising whitespace."""
    docs = read_table_parallel(spark, corpus_dir, "documents").select(
        "doc_id", normalise_whitespace("text").alias("text")
    )
    groups = find_exact_duplicates(docs.withColumn("text_sha256", sha2("text", 256)))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_store_checksums(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus's token files and read back each document's position, length and checksum."""
    return corpus.write_and_check_tokens(read_table(spark, corpus_dir, "documents"))


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    docs = read_table_parallel(spark, corpus_dir, "documents")
    return with_token_counts(docs, tokenizer_path(corpus.COUNTING_TOKENIZER)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > corpus.CONTEXT_TOKENS).alias("over_limit"),
    )
