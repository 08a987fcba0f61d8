"""Mix data sources to target weights using hash-based sampling.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for a number of full passes, plus a
partial pass over the documents whose hash is below a threshold. Word count histograms by hash prefix locate the bucket
containing the threshold, and only that bucket is refined. Documents are never sorted, and no text is shuffled.

The hashes do not depend on the budget, so mixes are nested: the mix for a larger budget contains that of a smaller one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.tasks import store, sanitise_text
from tillroll.operators.joins import left_join_lookup
from tillroll.operators.ordering import with_sequence

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12
_PLAN_COLUMNS = ["origin", "budget", "source_size", "target", "passes"]


def compute_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Scan the texts once and store doc_id, source, size and draw (the sampling hash) for each row.

    ``size`` is the number of words delimited by ASCII whitespace, or 0 for null text. Other columns are ignored.
    """
    size = regexp_count(sanitise_text("text"), lit(WORD_PATTERN)).cast("bigint")
    return store(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("draw")
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    ranked = with_sequence(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "rank", start=0
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("rank") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the number of full ``passes`` and the partial-pass ``threshold`` for each source and budget.

    A budget is a multiple of the total word count, allocated by ``weights`` (source, weight). Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed. The sampled word count differs from its
    target by at most half a document, counting duplicate rows as one combined document. Null is treated as a separate
    source, sources without a positive weight get no allocation, and multiple weights for a source are summed.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "give at least one budget, none negative, and max_repeats of at least 1"
        )
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    totals = [
        coalesce(F.sum("size"), lit(0)),
        greatest(F.sum("weight").cast("double"), lit(0.0)),
    ]
    sources = store(
        combined.groupBy(_source_join_key())
        .agg(*totals)
        .toDF("origin", "source_size", "weight"),
        "sources",
    )
    targets = reduce(
        DataFrame.union,
        (
            _allocate_targets(sources, budget, max_repeats)
            for budget in sorted(set(budgets))
        ),
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return store(
        _with_thresholds(targets.withColumn("passes", passes), sizes), "mix-plan"
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the source size, target, ``copies`` and sampled word count (``taken``) per ``sizes`` row and budget."""
    joined = left_join_lookup(
        sizes.withColumn("origin", _source_join_key()), plan, "origin", "draw"
    )
    count_columns = [
        (col("size") * _copy_count()).alias("taken"),
        _copy_count().alias("copies"),
    ]
    return joined.select(
        "doc_id", "size", "source_size", "target", *count_columns, "source", "budget"
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Emit each row zero or more times according to the plan, preserving all columns.

    ``seed`` must match the one passed to ``compute_document_sizes``. Duplicate rows have the same sampling hash and
    therefore the same copy count. Rows are dropped if their source has no words or is missing from the plan.
    """
    hashed = docs.select(
        struct("*").alias("document"),
        _source_join_key(),
        _sampling_hash(seed).alias("draw"),
    )
    joined = left_join_lookup(
        hashed, plan.filter(col("budget") == budget), "origin", "draw"
    )
    repeated = joined.select(
        "document", explode(array_repeat(lit(0), _copy_count().cast("int")))
    )
    return repeated.select("document.*")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _copy_count() -> Column:
    return col("passes") + (col("draw") < col("threshold")).cast("bigint")


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until the budget is met or all sources are capped."""
    cap = col("source_size") * max_repeats
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * rate)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            target = least(cap.cast("double"), weight * rate)
            return sources.select(
                "origin",
                lit(float(budget)).alias("budget"),
                "source_size",
                target.alias("target"),
            )
        rate = next_rate


def _with_thresholds(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Refine each threshold by ``BUCKET_BITS`` bits per iteration until its bucket contains a single hash value."""
    hashes = sizes.filter("size > 0").select(_source_join_key(), "size", "draw")
    remaining_words = F.round(col("target") - col("passes") * col("source_size")).cast(
        "bigint"
    )
    search_state = targets.withColumns(
        {"threshold": lit(0).cast("bigint"), "wanted": remaining_words}
    )
    states = [search_state]
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        if (unresolved := search_state.filter("wanted > 0")).isEmpty():
            break
        search_state = store(
            _refine_boundary_buckets(hashes, unresolved, shift), "mix-boundaries"
        )
        states.append(search_state)
    return reduce(DataFrame.unionByName, states).filter("wanted = 0").drop("wanted")


def _refine_boundary_buckets(
    hashes: DataFrame, search_state: DataFrame, shift: int
) -> DataFrame:
    """Split each ``threshold`` bucket and select the sub-bucket where the cumulative word count reaches ``wanted``."""
    in_bucket = shiftright("draw", shift + BUCKET_BITS) == shiftright(
        "threshold", shift + BUCKET_BITS
    )
    histogram = (
        left_join_lookup(hashes, search_state, "origin", "draw")
        .filter(in_bucket)
        .groupBy(*_PLAN_COLUMNS, "wanted", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    words, min_hash = col("words"), col("lowest")
    words_before = (
        F.sum(words).over(Window.partitionBy("origin", "budget").orderBy("bucket"))
        - words
    )
    boundaries = histogram.withColumn("wanted", col("wanted") - words_before).filter(
        col("wanted").between(1, words)
    )

    has_single_hash = min_hash == col("highest")
    should_round_up = has_single_hash & (2 * col("wanted") >= words)
    return boundaries.select(
        *_PLAN_COLUMNS,
        (min_hash + should_round_up.cast("bigint")).alias("threshold"),
        when(has_single_hash, 0).otherwise(col("wanted")).alias("wanted"),
    )
