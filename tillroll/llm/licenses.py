"""Detect license text in documents using only built-in DataFrame functions.

Texts are split into overlapping windows of word shingles, and each window gets one MinHash value per band. Templates
are windowed at every offset, so any window of a copy aligns with some template window. A band collision between a
window and a template produces a candidate, which is verified by computing the exact containment of the template's
shingles in the text around that window.

A three-word notice covers only an eighth of a window, so each band has a single row, and ``ScanSettings.bands_for``
derives each template's band count from the worst-case similarity. Candidate lookup runs in the scan stage against a
broadcast index, and only the regions around collisions are shuffled. That stage relies on whole-stage code generation
(enabled by default) to index into a document's word array without copying it for each window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.license_templates import TEMPLATES

# Limits the size of both broadcasts: a character adds at most half a word, and a word at most one index row per band.
MAX_TEMPLATE_CHARS = 2_000_000
# Maximum length of a match relative to its template, allowing for names, numbering and comment markers.
_MAX_SPAN_RATIO = 1.25
_WORD = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters. A match must contain at least ``min_containment`` of the template's distinct shingles."""

    min_containment: float = 0.85
    max_miss_probability: float = 1e-4
    shingle_words: int = 3
    window_shingles: int = 8
    window_step: int = 6

    def __post_init__(self):
        if not (0 < self.min_containment <= 1 and 0 < self.max_miss_probability < 1):
            raise ValueError(
                "need 0 < min_containment <= 1 and 0 < max_miss_probability < 1"
            )
        if not (self.shingle_words > 0 and 0 < self.window_step < self.window_shingles):
            raise ValueError(
                "need shingle_words > 0 and 0 < window_step < window_shingles"
            )

    def worst_similarity(self, n_shingles: int, n_distinct: int) -> float:
        """Return a lower bound on the best Jaccard similarity between a match's windows and its template's windows.

        The shared shingles are spread over the windows covering the match, so one has at least the average count.
        """
        guaranteed_span = self.window_shingles - self.window_step + 1
        n_windows = 1 + max(
            0, math.ceil((n_shingles - guaranteed_span) / self.window_step)
        )
        min_overlap = math.ceil(
            math.ceil(self.min_containment * n_distinct) / n_windows
        )
        return min_overlap / (
            self.window_shingles + min(n_distinct, self.window_shingles) - min_overlap
        )

    def bands_for(self, n_shingles: int, n_distinct: int) -> int:
        """Return the minimum band count that keeps the worst-case miss probability within ``max_miss_probability``."""
        similarity = min(self.worst_similarity(n_shingles, n_distinct), 0.5)
        return math.ceil(math.log(self.max_miss_probability) / math.log(1 - similarity))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per doc_id with its sorted ``licenses`` and its ``matches`` against ``templates`` (license, text).

    Each match holds the zero-based first and last word positions of a template's best occurrence, the license and the
    containment. Overlapping matches are ranked by shared shingle count, then by containment; exact ties are all kept.
    Case and punctuation are ignored. Null and empty texts have no matches. Rows with the same id, including null, are
    treated as one document, and other columns are ignored.
    """
    template_df = _build_template_table(docs.sparkSession, templates, settings)
    regions = _find_candidate_regions(
        docs.select("doc_id", _words("text").alias("words")), template_df, settings
    )
    best = (
        _verify(regions, template_df, settings)
        .groupBy("doc_id", "template")
        .agg(F.max("match").alias("match"))
    )

    def is_suppressed(match: Column) -> Column:
        def is_stronger_overlap(other: Column) -> Column:
            overlaps = (other["first_word"] <= match["last_word"]) & (
                match["first_word"] <= other["last_word"]
            )
            return overlaps & (other["strength"] > match["strength"])

        return exists("found", is_stronger_overlap)

    def format_match(match: Column) -> Column:
        fields = [
            match[name].alias(name) for name in ("first_word", "last_word", "license")
        ]
        return struct(*fields, match["strength"]["containment"].alias("containment"))

    # The collected list has at most one match per template, regardless of document length.
    doc_matches = best.unionByName(docs.select("doc_id"), allowMissingColumns=True)
    doc_matches = doc_matches.groupBy("doc_id").agg(
        collect_list("match").alias("found")
    )
    retained = sort_array(
        transform(F.filter("found", lambda match: ~is_suppressed(match)), format_match)
    )
    matches = doc_matches.select("doc_id", retained.alias("matches"))
    return matches.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], settings: ScanSettings
) -> DataFrame:
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have from 1 to {MAX_TEMPLATE_CHARS} characters together"
        )
    names, texts = (lit(list(column)) for column in zip(*templates))
    raw_df = spark.range(0, 1, 1, 1).select(posexplode(texts).alias("template", "text"))
    template_df = raw_df.select(
        "template",
        get(names, "template").alias("license"),
        _words("text").alias("words"),
    )
    template_df = template_df.withColumn(
        "wanted", array_distinct(_shingles(col("words"), settings))
    )

    sizes = sorted(
        template_df.select(
            "template", _n_shingles(col("words"), settings), size("wanted")
        ).collect()
    )
    if too_short := [
        templates[template_id][1]
        for template_id, _, n_distinct in sizes
        if not n_distinct
    ]:
        raise ValueError(
            f"templates need at least {settings.shingle_words} words: {too_short}"
        )
    n_bands = lit(
        [
            settings.bands_for(n_shingles, n_distinct)
            for _, n_shingles, n_distinct in sizes
        ]
    )
    radius = (
        ceil(size("words") * _MAX_SPAN_RATIO).cast("int") + settings.window_shingles
    )
    return template_df.withColumns(
        {"n_bands": get(n_bands, "template"), "reach": radius}
    )


def _find_candidate_regions(
    texts: DataFrame, template_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the text around each band collision, aligned to multiples of ``reach`` so regions can be deduplicated."""
    n_bands = template_df.agg(F.max("n_bands")).first()[0]
    index = _with_band_keys(template_df, 1, n_bands, settings).filter("band < n_bands")
    index = index.select("band_key", "template", "reach").distinct()
    hits = _with_band_keys(texts, settings.window_step, n_bands, settings).join(
        broadcast(index), "band_key"
    )

    start, radius = col("start"), col("reach")
    offset = greatest(start - start % radius - radius, lit(0))
    region = array_join(F.slice("words", offset + 1, 3 * radius), " ")
    return hits.select(
        "doc_id", "template", offset.alias("offset"), region.alias("region")
    ).distinct()


def _with_band_keys(
    texts: DataFrame, step: int, n_bands: int, settings: ScanSettings
) -> DataFrame:
    """Return one row per window and band. Windows that extend past the end are padded with the last shingle."""
    last = _n_shingles(col("words"), settings) - 1
    windows = texts.withColumn(
        "start", explode(when(last >= 0, sequence(lit(0), last, lit(step))))
    )

    def hash_shingle(position: int) -> Column:
        first = least(col("start") + position, last)
        words = [
            get("words", first + offset) for offset in range(settings.shingle_words)
        ]
        return shiftrightunsigned(xxhash64(*words), 33)

    hashes = {
        f"shingle_{position}": hash_shingle(position)
        for position in range(settings.window_shingles)
    }
    # Multiplying by an odd number permutes the 32-bit values, and with 31-bit hashes it cannot overflow.
    factors = array(
        *(
            shiftrightunsigned(xxhash64(lit(band)), 32).bitwiseOR(1)
            for band in range(n_bands)
        )
    )
    banded = windows.withColumns(hashes).select(
        "*", posexplode(factors).alias("band", "factor")
    )
    minhash = least(
        *((col(name) * col("factor")).bitwiseAND(0xFFFFFFFF) for name in hashes)
    )
    return banded.withColumn("band_key", minhash * n_bands + col("band"))


def _verify(
    regions: DataFrame, template_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Verify candidates on exact shingle strings. Stronger matches compare as greater; ties favour the earlier one."""
    split = regions.withColumn("words", F.split("region", " ")).withColumn(
        "seen", _shingles(col("words"), settings)
    )
    candidates = split.join(
        broadcast(template_df.select("template", "license", "wanted")), "template"
    )
    candidates = candidates.withColumn("shared", array_intersect("seen", "wanted"))
    containment = size("shared") / size("wanted")

    def word_position(shared_index: int) -> Column:
        return (
            col("offset")
            + array_position("seen", element_at("shared", shared_index))
            - 1
        )

    match = struct(
        struct(
            size("shared").alias("n_shared"), containment.alias("containment")
        ).alias("strength"),
        (-word_position(1)).alias("earliness"),
        word_position(1).alias("first_word"),
        (word_position(-1) + settings.shingle_words - 1).alias("last_word"),
        "license",
    )
    return candidates.filter(containment >= settings.min_containment).select(
        "doc_id", "template", match.alias("match")
    )


def _words(column: str) -> Column:
    return regexp_extract_all(lower(coalesce(column, lit(""))), lit(_WORD), 0)


def _n_shingles(words: Column, settings: ScanSettings) -> Column:
    return size(words) - (settings.shingle_words - 1)


def _shingles(words: Column, settings: ScanSettings) -> Column:
    start_words = F.slice(words, 1, greatest(_n_shingles(words, settings), lit(0)))
    return transform(
        start_words,
        lambda _, i: array_join(F.slice(words, i + 1, settings.shingle_words), " "),
    )
