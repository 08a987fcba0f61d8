"""Resolve a micro-batch of file paths to complete delivered files, assigning each file to exactly one batch."""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import escape_glob, as_uri, make_empty_file, list_names
from tillroll.sources.listing import GONE, LATE, Piece, list_pieces
from tillroll.sources.progress import Progress
from tillroll.streaming.runner import file_stream_reader

_PIECES_NAME = "pieces"
_PIECES_SCHEMA = pa.schema(
    dict(file_id=pa.string(), path=pa.string(), n_bytes=pa.int64(), fault=pa.string())
)


def stream_file_paths(
    spark: SparkSession, inbox: str, max_files_per_batch: int | None
) -> DataFrame:
    """Stream the ``path`` of each new file under a folder without reading its content."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        file_stream_reader(spark, max_files_per_batch)
        .format("binaryFile")
        .schema(schema)
    )
    # Moved files keep their modification time, and by default Spark skips files a week older than the newest one.
    return reader.load(
        escape_glob(inbox), recursiveFileLookup=True, maxFileAge="36500d"
    ).select("path")


def get_batch_pieces(
    inbox: str, paths_df: DataFrame, progress: Progress
) -> list[Piece]:
    """Return all pieces of a batch's files, excluding those claimed by earlier batches. Retries get the same pieces.

    Spark never reports empty or hidden files, so they are assigned to the first batch that finds them. A piece that
    arrives after its file was claimed is treated as a separate invalid file, as is a reported file that is now missing.
    """
    if (recorded_df := progress.recall(_PIECES_NAME)) is not None:
        return [Piece(*row) for row in recorded_df.collect()]
    # Safe to collect: no larger than the file listing Spark already holds for the batch.
    batch_paths = {row.path for row in paths_df.collect()}
    all_pieces = list_pieces(progress.spark, inbox)
    pieces_by_file = defaultdict(list)
    for piece in all_pieces:
        pieces_by_file[piece.file_id].append(piece)
    pieces = [
        Piece(as_uri(progress.spark, path), path, 0, GONE)
        for path in batch_paths - {piece.path for piece in all_pieces}
    ]
    for file_id, file_pieces in pieces_by_file.items():
        if file_pieces[0].path in batch_paths and file_id == as_uri(
            progress.spark, file_pieces[0].path
        ):
            pieces += file_pieces
        elif any(piece.fault or piece.path in batch_paths for piece in file_pieces):
            pieces += _claim_pieces(file_pieces, progress)
    table = pa.Table.from_pylist([piece._asdict() for piece in pieces], _PIECES_SCHEMA)
    progress.record(_PIECES_NAME, progress.spark.createDataFrame(table).coalesce(1))
    return pieces


def _claim_pieces(pieces: list[Piece], progress: Progress) -> list[Piece]:
    """Claim a file's pieces that no earlier batch has claimed, using marker files named by path hash and batch ID."""
    claims_dir = f"{progress.journal}/claims/{_sha256_hex(pieces[0].file_id)}"
    claims = (name.split("_") for name in list_names(progress.spark, claims_dir))
    claimed = {digest for digest, batch_id in claims if int(batch_id) < progress.number}
    unclaimed = [piece for piece in pieces if _sha256_hex(piece.path) not in claimed]
    for piece in unclaimed:
        make_empty_file(
            progress.spark, f"{claims_dir}/{_sha256_hex(piece.path)}_{progress.number}"
        )
    return (
        [
            piece._replace(file_id=as_uri(progress.spark, piece.path), fault=LATE)
            for piece in unclaimed
        ]
        if claimed
        else unclaimed
    )


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()
