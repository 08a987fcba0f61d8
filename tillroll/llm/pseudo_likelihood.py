"""Score documents by masked pseudo-likelihood: how well each token is predicted from its left and right context.

Tokens are case-sensitive runs of letters and digits, or runs of ASCII punctuation. The most frequent tokens each have
their own class, and all others are bucketed into shared classes by suffix:

    P(token | context) = P(class | context) * count(token) / count(class)

A window network predicts the first factor. The second uses exact corpus-wide token counts, which stay in a table:
only the top ``n_frequent`` tokens are sent to tasks, and the rest are looked up with a join. The network is also
trained on every token. In each round, every task trains a replica on its partition and Spark averages the parameters.
(Salazar et al., "Masked language model scoring", 2020.)
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from tillroll.llm import spans
from tillroll.llm.tasks import map_texts, store, with_text_columns
from tillroll.llm.window_network import N_CLASSES, Adam, NetworkShape, WindowNetwork
from tillroll.operators.joins import left_join_salted

N_FREQUENT_TOKENS = 1 << 18
N_SUFFIX_CLASSES = N_CLASSES // 2
# Each round trains on one range of document hash buckets. Early rounds are short, so that the replicas converge
# before training for long without synchronisation.
_ROUND_BOUNDARIES = (0, 1, 4, 16)
_COUNTING_SLICE_BYTES = 4 << 20
_SCORING_BATCH_SIZE = 8192
_SPACE, _WORD, _PUNCTUATION = range(3)
_KIND_BY_BYTE = np.array(
    [
        (
            _SPACE
            if byte <= 0x20
            else _WORD if byte >= 0x80 or chr(byte).isalnum() else _PUNCTUATION
        )
        for byte in range(256)
    ],
    np.uint8,
)
_CLASS_BY_SUFFIX = (
    spans.splitmix64_mix(np.arange(1 << 16, dtype=np.uint64)) % N_SUFFIX_CLASSES
).astype(np.uint16)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts, in descending order of count, plus the counts of all classes.

    Each shared suffix class has a pseudocount of one to account for unseen tokens.
    """

    frequent: pd.Index
    counts: np.ndarray
    class_counts: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's class and frequency rank. The rank is -1 for tokens not in ``frequent``."""
        rank = self.frequent.get_indexer(tokens)
        has_own_class = (rank >= 0) & (rank < N_CLASSES - N_SUFFIX_CLASSES)
        return (
            np.where(
                has_own_class, N_SUFFIX_CLASSES + rank, tokens & (N_SUFFIX_CLASSES - 1)
            ).astype(np.int16),
            rank,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A fitted masked language model. ``token_counts`` is the materialised (token, count) table of all tokens."""

    network: WindowNetwork
    vocabulary: Vocabulary
    token_counts: DataFrame


def fit_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    batch_tokens: int = 4096,
    learning_rate: float = 0.01,
    n_frequent: int = N_FREQUENT_TOKENS,
    seed: int = 0,
) -> MaskedModel:
    """Count and train on every token in the ``text`` column. Duplicate rows all count, and nulls are treated as empty.

    The weights depend slightly on how the rows are partitioned, as with any data-parallel training.
    """
    partial_counts = map_texts(
        docs,
        _count_tokens,
        "token bigint, count bigint",
        slice_bytes=_COUNTING_SLICE_BYTES,
    )
    token_counts = store(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    vocabulary = _build_vocabulary(token_counts, n_frequent)
    network = WindowNetwork.untrained(shape, vocabulary.class_counts, seed)

    bucket = pmod(xxhash64("text"), lit(_ROUND_BOUNDARIES[-1]))
    for lo, hi in list(pairwise(_ROUND_BOUNDARIES)) * epochs:
        train = partial(
            _train_replica, network, vocabulary, batch_tokens, learning_rate
        )
        replicas = map_texts(
            docs.where(bucket.between(lo, hi - 1)),
            train,
            "place bigint, value float, weight double",
        )
        weighted_mean = F.sum(col("value") * col("weight")) / F.sum("weight")
        # Collect one row per parameter, regardless of the number of tasks.
        averaged = (
            replicas.groupBy("place")
            .agg(weighted_mean.cast("float").alias("value"))
            .toArrow()
            .sort_by("place")
        )
        if len(averaged):
            network = replace(network, parameters=averaged["value"].to_numpy())
    return MaskedModel(network, vocabulary, token_counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return doc_id, n_tokens, log_likelihood and pseudo_perplexity (lower is more typical) for each row of ``docs``.

    ``log_likelihood`` is the sum of the natural logs of the tokens' conditional probabilities. Unseen tokens get a
    count of one. A text that is null or has no tokens gets a log-likelihood of 0 and a null perplexity. Rows are
    scored independently, so ids may be null or duplicated. Other columns are ignored.
    """
    score = partial(_score_texts, model.network, model.vocabulary)
    scored = with_text_columns(
        docs.select("doc_id", "text"),
        score,
        "n_tokens bigint, base double, rare array<bigint>",
    )
    scored = store(
        scored.drop("text").withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )

    rare = left_join_salted(
        scored.select("row", explode("rare").alias("token")),
        model.token_counts,
        "token",
        "row",
    )
    corrections = (
        rare.where("count > 1").groupBy("row").agg(F.sum(log("count")).alias("gain"))
    )
    log_likelihood = col("base") + coalesce("gain", lit(0.0))
    perplexity = exp(try_divide(-log_likelihood, "n_tokens"))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("pseudo_perplexity"),
    )


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. A hash's low bits encode the class of the token's two-byte suffix."""
    data, offsets = spans.utf8_bytes(texts)
    starts, lengths, token_offsets = spans.find_runs(_KIND_BY_BYTE[data], offsets)
    last_pos = starts + lengths - 1
    suffix = _CLASS_BY_SUFFIX[
        data[np.maximum(last_pos - 1, starts)].astype(np.uint16) << 8 | data[last_pos]
    ]
    return (
        spans.hash_spans(data, starts, lengths) * np.uint64(N_SUFFIX_CLASSES) | suffix
    ).view(np.int64), token_offsets


def _count_tokens(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        yield np.unique(tokenise(batch["text"])[0], return_counts=True)


def _build_vocabulary(token_counts: DataFrame, n_frequent: int) -> Vocabulary:
    # Find the count cutoff from a histogram of a few hundred bins to avoid sorting the long tail.
    histogram = token_counts.groupBy(floor(16 * log2("count")).alias("step")).agg(
        F.min("count"), F.count("*")
    )
    bins = sorted(histogram.drop("step").collect(), reverse=True)
    cumulative = np.cumsum([n_tokens for _, n_tokens in bins])
    min_count = min(
        (
            count
            for (count, _), n_tokens in zip(bins, cumulative)
            if n_tokens <= n_frequent
        ),
        default=None,
    )
    top_tokens = token_counts.where(col("count") >= lit(min_count)).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    frequent = top_tokens["token"].to_numpy()
    counts = top_tokens["count"].to_numpy()

    class_counts = np.zeros(N_CLASSES)
    class_counts[:N_SUFFIX_CLASSES] = 1
    for suffix, count in (
        token_counts.groupBy(pmod("token", lit(N_SUFFIX_CLASSES)))
        .agg(F.sum("count"))
        .collect()
    ):
        class_counts[suffix] += count
    own_class_ranks = np.arange(min(len(frequent), N_CLASSES - N_SUFFIX_CLASSES))
    np.subtract.at(
        class_counts,
        frequent[own_class_ranks] % N_SUFFIX_CLASSES,
        counts[own_class_ranks],
    )
    class_counts[N_SUFFIX_CLASSES + own_class_ranks] = counts[own_class_ranks]
    return Vocabulary(pd.Index(frequent), counts, class_counts)


def _train_replica(
    start: WindowNetwork,
    vocabulary: Vocabulary,
    batch_tokens: int,
    rate: float,
    batches: Iterator[pa.RecordBatch],
):
    network = replace(start, parameters=start.parameters.copy())
    optimiser = Adam(network.parameters, rate)
    n_tokens = 0
    for batch in batches:
        tokens, offsets = tokenise(batch["text"])
        classes, _ = vocabulary.look_up(tokens)
        contexts = network.contexts(classes, offsets)
        n_steps = -(-len(tokens) // batch_tokens)
        # Striding mixes all documents of the slice into every mini-batch.
        for step in range(n_steps):
            optimiser.step(
                network.gradient(contexts[step::n_steps], classes[step::n_steps])
            )
        n_tokens += len(tokens)
    if n_tokens:
        yield np.arange(len(network.parameters)), network.parameters, np.full(
            len(network.parameters), float(n_tokens)
        )


def _score_texts(
    network: WindowNetwork, vocabulary: Vocabulary, texts: pa.Array
) -> list:
    """Return each text's token count, base score (assuming a count of one for rare tokens) and list of rare tokens."""
    tokens, offsets = tokenise(texts)
    classes, rank = vocabulary.look_up(tokens)
    contexts = network.contexts(classes, offsets)
    scores = -np.log(vocabulary.class_counts[classes])
    for batch_start in range(0, len(tokens), _SCORING_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SCORING_BATCH_SIZE)
        scores[batch] += network.log_probabilities(contexts[batch], classes[batch])
    frequent_idx = np.flatnonzero(rank >= 0)
    rare_idx = np.flatnonzero(rank < 0)
    scores[frequent_idx] += np.log(vocabulary.counts[rank[frequent_idx]])
    base_scores = np.bincount(spans.parent_indices(offsets), scores, len(texts)).astype(
        float
    )
    return [
        np.diff(offsets),
        base_scores,
        pa.ListArray.from_arrays(np.searchsorted(rare_idx, offsets), tokens[rare_idx]),
    ]
