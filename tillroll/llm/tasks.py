"""Spark helpers for the text operators: size-bounded Arrow batches and materialised intermediate results."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tillroll.session import session_setting
from tillroll.sources.scratch import materialise, is_local_mode

SLICE_BYTES = 1 << 20
# Rows that contain full texts are wide, so a key causes skew at a much lower row count than with narrow rows.
TEXTS_PER_SALT = 1_000
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: str) -> Column:
    """Cast the column to valid UTF-8, replacing nulls with empty strings and invalid sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    source: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to each slice of texts.

    Only the text column is sent to Python workers, and texts are never null or split. No shuffle is needed.
    """
    configure_workers(docs.sparkSession)
    fields = StructType.fromDDL(schema)

    @arrow_udf(fields)
    def text_columns(texts: pa.Array) -> pa.Array:
        results = (func(texts[chunk]) for chunk in iter_slices(texts, slice_bytes))
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(columns, fields.names) for columns in results]
        )

    # Mark the UDF non-deterministic so that Spark does not inline it into a later filter and evaluate it twice.
    temp_col = f"_{uuid4().hex}"
    computed = docs.withColumn(
        temp_col, text_columns.asNondeterministic()(sanitise_text(source))
    )
    return computed.withColumns(
        {name: col(temp_col)[name] for name in fields.names}
    ).drop(temp_col)


def map_texts(
    docs: DataFrame,
    func: Callable[
        [Iterator[pa.RecordBatch]], Iterable[Sequence[pa.Array | np.ndarray]]
    ],
    schema: str,
    extra_cols: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each partition to any number of rows. ``func`` receives batch slices with ``text`` and ``extra_cols``."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]):
        return func(
            batch[chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"], slice_bytes)
        )

    return map_batches(
        docs.select(*extra_cols, sanitise_text("text").alias("text")),
        apply_to_slices,
        schema,
    )


def map_batches(
    rows: DataFrame,
    func: Callable[
        [Iterator[pa.RecordBatch]], Iterable[Sequence[pa.Array | np.ndarray]]
    ],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its columns in ``schema`` order."""
    configure_workers(rows.sparkSession)
    names = StructType.fromDDL(schema).names
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(list(columns), names) for columns in func(batches)
        ),
        schema,
    )


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a batch at text boundaries. Excluding its last text, no slice exceeds ``slice_bytes``."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_points = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and clean up the shuffle files it no longer needs."""
    with session_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialise(rows, label)


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured, as several copies of each batch are held off-heap.

    In local mode, also add the package root to the workers' ``PYTHONPATH``. On a cluster, use ``--py-files``.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 8 * SLICE_BYTES)
    root = str(Path(__file__).parents[2])
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local_mode(spark) and root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *python_paths])
