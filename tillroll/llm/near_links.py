"""Find links between similar shingle sets without enumerating all pairs in each LSH bucket.

A *node* is a distinct shingle set, and a *bucket* holds the nodes whose sketches agree on one band of registers. Each
member is first compared with its bucket's leader, which connects most of a duplicate cluster in linear time. The
remaining candidates are pairs that share a bucket but are still in different components. An exact filter prunes nodes
that share too few shingles with other components, and the remaining sketches are compared in tiles of bounded size.
Within a tile, an exact bound from parity bitmaps also prunes pairs just below the threshold: a cluster of edited
copies has quadratically many of these, and the estimate cannot distinguish them from true matches. Every pair must
pass the sketch estimate before its texts are fetched, and links are always verified on the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.hyperminhash import (
    N_BUCKETS,
    REGISTER,
    may_reach_threshold,
    parity_bitmap,
    decode_registers,
    build_shingle_sets,
)
from tillroll.llm.spans import utf8_bytes
from tillroll.llm.tasks import (
    SLICE_BYTES,
    TEXTS_PER_SALT,
    map_batches,
    iter_slices,
    store,
    with_text_columns,
)
from tillroll.operators.joins import (
    SALT_COLUMN,
    SALT_COUNT_COLUMN,
    HotKeys,
    left_join_salted,
)

_SHINGLES_PER_GRID_CELL = 2_000_000
_SKETCH_PAIR_BATCH_SIZE = 4096
_PAIRS_SCHEMA = "node bigint, other bigint, lot bigint, n_shingles bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``shingle_words``-word shingles are linked if their Jaccard similarity reaches ``min_percent`` percent.

    ``band_rows`` is the number of registers per LSH band. ``tile_size`` limits how many members one task compares
    and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_rows: int = 5
    tile_size: int = 1000

    def __post_init__(self):
        if not (
            0 < self.min_percent <= 100
            and min(self.shingle_words, self.band_rows, self.tile_size) > 0
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and the other settings positive"
            )
        if self.miss_probability > 1e-3:
            raise ValueError(
                f"bands would miss {self.miss_probability:.2%} of the weakest links; lower band_rows"
            )

    @property
    def threshold(self) -> float:
        return self.min_percent / 100

    def is_reached(self, overlap, size, other_size):
        """Check whether these set sizes and overlap meet the Jaccard threshold. Accepts numbers, arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    @property
    def n_bands(self) -> int:
        return N_BUCKETS // self.band_rows

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold shares no band (one in a million by default)."""
        return (1 - self.threshold**self.band_rows) ** self.n_bands


def build_lsh_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, HotKeys]:
    """Return the members of non-singleton buckets as (bucket, node, leader, several_pairs), and the hot bucket keys.

    The leader is the member with the most collisions across all its bands, which tends to be the cluster's original
    document. Hot buckets are salted, with one leader per salt.
    """
    # Skip sets too small to meet the threshold even against the closest possible set, which has one extra shingle.
    n_shingles = col("n_shingles")
    linkable = nodes.filter(
        similarity.is_reached(n_shingles, n_shingles, n_shingles + 1)
    )
    bands = linkable.select(
        "node", "registers", explode(lit(list(range(similarity.n_bands)))).alias("band")
    )
    width = similarity.band_rows * REGISTER.itemsize
    digest = shiftrightunsigned(
        xxhash64(substring("registers", col("band") * width + 1, width)), 9
    )
    entries = bands.select((digest * N_BUCKETS + col("band")).alias("bucket"), "node")

    hot_keys = HotKeys.find(entries, ["bucket"], similarity.tile_size)
    window = Window.partitionBy("bucket", SALT_COLUMN)
    salted = hot_keys.deal(entries, struct("bucket", "node")).withColumn(
        "in_share", count("*").over(window)
    )
    bucket_size = col("in_share") * col(SALT_COUNT_COLUMN)
    members = salted.filter(bucket_size > 1).withColumn(
        "meets", F.sum(bucket_size).over(Window.partitionBy("node"))
    )
    leader = max_by("node", struct("meets", -col("node"))).over(window)
    has_multiple_pairs = (col("in_share") > 2) | (col(SALT_COUNT_COLUMN) > 1)
    members = members.select(
        "bucket",
        "node",
        leader.alias("leader"),
        has_multiple_pairs.alias("several_pairs"),
    )
    return store(members, "bucket-members"), hot_keys


def find_leader_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the member-leader pairs that pass the sketch estimate. ``texts`` must contain every member's sketch."""
    pairs = members.filter("node != leader").select(
        "node", col("leader").alias("other")
    )
    sketches = texts.select("node", "n_shingles", "registers")
    leader_sketches = sketches.toDF("other", "other_shingles", "other_registers")
    sketch_pairs = _deduplicate_and_join(pairs, leader_sketches, "other", "node").join(
        sketches.hint("merge"), "node"
    )
    return store(
        map_batches(
            sketch_pairs, partial(_filter_candidate_pairs, similarity), _PAIRS_SCHEMA
        ),
        "leader-pairs",
    )


def find_remaining_pairs(
    members: DataFrame,
    hot_keys: HotKeys,
    texts: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
):
    """Return same-bucket pairs not yet connected in ``roots`` that pass the overlap bounds and the sketch estimate."""
    labelled = members.filter("several_pairs").join(roots.hint("merge"), "node", "left")
    labelled = labelled.select("bucket", "node", coalesce("root", "node").alias("root"))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("divided"))
        .filter("divided")
    )
    unresolved = store(
        hot_keys.left_join(labelled, mixed_buckets, "node")
        .filter("divided")
        .drop("divided"),
        "suspects",
    )

    candidates = _filter_by_cross_component_overlap(
        texts.join(unresolved.select("node", "root").distinct(), "node"), similarity
    )
    candidates = store(candidates, "contenders").hint("merge")
    tiled = _build_tiles(
        unresolved.join(candidates, "node", "left_semi"), hot_keys, similarity.tile_size
    )
    tiles = tiled.join(candidates, "node").groupBy("bucket", "low", "high")
    return store(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, similarity), _PAIRS_SCHEMA),
        "open-pairs",
    )


def verified_links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs on full shingle sets and return enough links (node, other) to connect those meeting the threshold.

    Pairs are hash-partitioned into cells with roughly equal shingle counts. Each cell fetches a required text once.
    """
    n_shingles = pairs.agg(F.sum("n_shingles")).first()[0] or 0
    n_cells = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_shingles / _SHINGLES_PER_GRID_CELL),
    )
    cell = pmod(xxhash64("node", "lot"), lit(n_cells))
    cell_nodes = pairs.select(
        cell.alias("cell"), explode(array("node", "other")).alias("node")
    )
    cell_texts = _deduplicate_and_join(
        cell_nodes, texts.select("node", "text"), "node", "cell"
    )
    cells = (
        pairs.select(cell.alias("cell"), "node", "other")
        .groupBy("cell")
        .cogroup(cell_texts.groupBy("cell"))
    )
    return cells.applyInArrow(
        lambda left, right: _verify_candidate_pairs(left, right, similarity),
        "node bigint, other bigint",
    )


def _deduplicate_and_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Deduplicate ``df`` and left-join ``lookup``. Hot keys are sampled first, so the distinct shuffle runs once."""
    return HotKeys.find(df, [key], TEXTS_PER_SALT).left_join(
        df.distinct(), lookup, salt_by
    )


def _filter_by_cross_component_overlap(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep nodes with enough ``shared`` shingles (those also present in another component) to meet the threshold.

    This avoids a quadratic number of comparisons when many otherwise different documents contain the same passage.
    """

    def compute_shingle_columns(text_batch: pa.Array) -> list[pa.Array]:
        hashes, offsets = build_shingle_sets(text_batch, similarity.shingle_words)
        parities = pa.array(
            map(parity_bitmap, np.split(hashes, offsets[1:-1])), pa.binary()
        )
        return [pa.ListArray.from_arrays(offsets, hashes.view(np.int64)), parities]

    shingled = with_text_columns(
        texts, compute_shingle_columns, "shingles array<bigint>, parity binary"
    )
    shingled = store(shingled.drop("text"), "shingles")
    shingles = shingled.select("node", "root", explode("shingles").alias("shingle"))
    common = (
        shingles.groupBy("shingle")
        .agg((F.min("root") != F.max("root")).alias("common"))
        .filter("common")
    )
    overlaps = left_join_salted(
        shingles.drop("root"), common, "shingle", "node"
    ).filter("common")
    overlaps = (
        overlaps.groupBy("node")
        .agg(count("*").alias("shared"))
        .join(shingled.drop("root", "shingles"), "node")
    )
    return overlaps.filter(
        similarity.is_reached(col("shared"), col("shared"), col("n_shingles"))
    )


def _build_tiles(candidates: DataFrame, hot_keys: HotKeys, tile_size: int) -> DataFrame:
    """Split buckets into blocks and pair them into tiles, skipping pairs within a bucket's largest component."""
    component_sizes = candidates.groupBy("bucket", "root").count()
    block_counts = component_sizes.groupBy("bucket").agg(
        max_by("root", struct("count", "root")).alias("largest"),
        ceil(F.max("count") / tile_size).alias("n_inner"),
        ceil((F.sum("count") - F.max("count")) / tile_size).alias("n_outer"),
    )
    joined = hot_keys.left_join(candidates, block_counts, "node").filter("n_outer > 0")
    in_largest = col("root") == col("largest")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    block = when(in_largest, n_outer + pmod(F.hash("node"), n_inner)).otherwise(
        pmod(F.hash("node"), n_outer)
    )
    n_tiles = when(in_largest, n_outer).otherwise(n_outer + n_inner)
    block_pairs = joined.select(
        *candidates.columns,
        block.alias("block"),
        explode(sequence(lit(0), n_tiles - 1)),
    )
    return block_pairs.withColumns(
        {"low": least("block", "col"), "high": greatest("block", "col")}
    ).drop("col")


def _filter_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
):
    for batch in batches:
        size = batch["n_shingles"].to_numpy()
        other_size = batch["other_shingles"].to_numpy()
        sketches = decode_registers(batch["registers"]), decode_registers(
            batch["other_registers"]
        )
        selected = np.flatnonzero(
            may_reach_threshold(*sketches, size, other_size, similarity.threshold)
        )
        node = batch["node"].take(selected)
        other = batch["other"].take(selected)
        yield node, other, np.zeros_like(selected), (size + other_size)[selected]


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    node, root, size, shared = (
        tile[name].to_numpy() for name in ("node", "root", "n_shingles", "shared")
    )
    bucket, low, high = (tile[name][0].as_py() for name in ("bucket", "low", "high"))
    block = tile["block"].to_numpy()
    registers = decode_registers(tile["registers"].combine_chunks())
    parity = (
        utf8_bytes(tile["parity"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    rows = np.flatnonzero(block == high)[:, None]
    columns = np.flatnonzero(block == low)

    max_overlap = np.minimum(shared[rows], shared[columns])
    is_candidate = (root[rows] != root[columns]) & similarity.is_reached(
        max_overlap, size[rows], size[columns]
    )
    row_indices, column_indices = np.nonzero(
        np.tril(is_candidate) if low == high else is_candidate
    )
    a = rows[row_indices, 0]
    b = columns[column_indices]

    keep_mask = np.zeros(len(a), bool)
    n_registers = similarity.n_bands * similarity.band_rows
    for start in range(0, len(a), _SKETCH_PAIR_BATCH_SIZE):
        batch = np.arange(start, min(start + _SKETCH_PAIR_BATCH_SIZE, len(a)))
        equal = (registers[a[batch]] == registers[b[batch]])[:, :n_registers].reshape(
            len(batch), similarity.n_bands, -1
        )
        # To avoid duplicates, emit a pair only from the bucket of its first matching band.
        batch = batch[equal.all(axis=2).argmax(axis=1) == bucket % N_BUCKETS]
        x, y = a[batch], b[batch]
        max_overlap = (
            size[x]
            + size[y]
            - np.bitwise_count(parity[x] ^ parity[y]).sum(axis=1, dtype=np.int64)
        ) // 2
        passes_estimate = may_reach_threshold(
            registers[x], registers[y], size[x], size[y], similarity.threshold
        )
        keep_mask[batch] = passes_estimate & similarity.is_reached(
            max_overlap, size[x], size[y]
        )
    a, b = a[keep_mask], b[keep_mask]
    return pa.table(
        {
            "node": node[a],
            "other": node[b],
            "lot": np.full(len(a), low),
            "n_shingles": size[a] + size[b],
        }
    )


def _verify_candidate_pairs(
    pairs: pa.Table, texts: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    shingle_sets = {}
    for batch in (
        batch[part]
        for batch in texts.to_batches()
        for part in iter_slices(batch["text"], SLICE_BYTES)
    ):
        hashes, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        shingle_sets.update(
            zip(batch["node"].to_pylist(), np.split(hashes, offsets[1:-1]))
        )

    parents = {node: node for node in shingle_sets}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    link_indices = []
    for index, (node, other) in enumerate(
        zip(pairs["node"].to_pylist(), pairs["other"].to_pylist())
    ):
        if find_root(node) != find_root(other):
            a, b = shingle_sets[node], shingle_sets[other]
            overlap = np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
            if similarity.is_reached(overlap, len(a), len(b)):
                parents[find_root(node)] = find_root(other)
                link_indices.append(index)
    return pairs.select(["node", "other"]).take(np.array(link_indices, np.int64))
