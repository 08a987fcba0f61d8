"""Cluster near-duplicate documents with HyperMinHash.

All texts are sketched in a single pass. Rows with the same shingle set are deduplicated into one node, so exact
duplicates add no further work. ``near_links`` finds the edges between nodes, and each connected component is a cluster.
"""

from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillroll.llm.components import connected_components
from tillroll.llm.hyperminhash import build_shingle_sets, compute_sketches
from tillroll.llm.near_links import (
    SimilarityConfig,
    build_lsh_buckets,
    find_leader_pairs,
    find_remaining_pairs,
    verified_links,
)
from tillroll.llm.tasks import TEXTS_PER_SALT, store, sanitise_text, with_text_columns
from tillroll.operators.joins import HotKeys, left_join_salted


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and kept for each row of ``docs``.

    Exactly one row per component is kept: the one with the minimum id, with ties broken arbitrarily. Null ids sort
    last. Null texts and texts without words have no shingles and never match other rows. Columns other than doc_id
    and text are ignored.
    """
    return _flag_duplicates(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove near-duplicate rows, preserving all columns. Rows with the same id and text appear at most once."""
    retained_keys = _flag_duplicates(docs, similarity).filter("kept").select("key")
    rows = docs.select(
        _document_key(docs), struct("*").alias("document")
    ).dropDuplicates(["key"])
    return rows.join(retained_keys.hint("merge"), "key", "left_semi").select(
        "document.*"
    )


def _flag_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed = docs.select(_document_key(docs), sanitise_text("text").alias("text"))
    schema = "n_shingles bigint, fingerprint binary, registers binary"
    sketched = with_text_columns(
        keyed, partial(_sketch_texts, similarity.shingle_words), schema
    ).drop("text")
    rows = store(sketched.withColumn("node", monotonically_increasing_id()), "sketches")
    rows = rows.withColumn(
        "rank", struct(isnull("key.doc_id").alias("no_id"), "key.doc_id", "node")
    )

    first_row = F.min(struct("rank", "node", "key", "n_shingles", "registers")).alias(
        "first"
    )
    nodes = (
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_row)
        .select("fingerprint", "first.*")
    )
    nodes = store(nodes, "shingle-sets")

    roots = _find_component_roots(nodes, keyed, similarity)
    node_roots = nodes.select("fingerprint", "node", "rank").join(
        roots.hint("merge"), "node", "left"
    )
    node_roots = node_roots.withColumn("root", coalesce("root", "node"))
    survivors = node_roots.groupBy("root").agg(F.min("rank").alias("keeper"))
    hot_roots = HotKeys.find(roots, ["root"], TEXTS_PER_SALT)
    survivor_lookup = hot_roots.left_join(node_roots, survivors, "node").select(
        "fingerprint", "keeper"
    )
    survivor = coalesce("keeper", "rank")
    return left_join_salted(
        rows, survivor_lookup, "fingerprint", "node", TEXTS_PER_SALT
    ).select(
        "key",
        "n_shingles",
        survivor["doc_id"].alias("component_id"),
        (survivor["node"] == col("node")).alias("kept"),
    )


def _find_component_roots(
    nodes: DataFrame, keyed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the nodes' connected components. Texts are shuffled once, to store those of nodes sharing an LSH bucket."""
    members, hot_keys = build_lsh_buckets(nodes, similarity)
    candidates = nodes.select("node", "key", "n_shingles", "registers").join(
        members.select("node").distinct(), "node"
    )
    texts = store(
        keyed.dropDuplicates(["key"]).join(candidates.hint("merge"), "key").drop("key"),
        "similar-texts",
    )

    roots = connected_components(
        verified_links(find_leader_pairs(members, texts, similarity), texts, similarity)
    )
    if not (
        remaining_pairs := find_remaining_pairs(
            members, hot_keys, texts, roots, similarity
        )
    ).isEmpty():
        roots = connected_components(
            verified_links(remaining_pairs, texts, similarity).union(roots)
        )
    return roots


def _document_key(docs: DataFrame) -> Column:
    """Build a join key that identifies a row's text even when ids are null or duplicated.

    Its fields are nullable to match the stored key's schema. Otherwise a join would cast it and reshuffle all texts.
    """
    stored_type = (
        f"struct<doc_id: {docs.select('doc_id').dtypes[0][1]}, text_hash: bigint>"
    )
    return struct("doc_id", xxhash64("text")).cast(stored_type).alias("key")


def _sketch_texts(shingle_words: int, texts: pa.Array) -> list:
    hashes, offsets = build_shingle_sets(texts, shingle_words)
    fingerprints = [
        blake2b(hashes[start:stop], digest_size=16).digest()
        for start, stop in pairwise(offsets.tolist())
    ]
    sketches = [registers.tobytes() for registers in compute_sketches(hashes, offsets)]
    return [
        np.diff(offsets),
        pa.array(fingerprints, pa.binary()),
        pa.array(sketches, pa.binary()),
    ]
