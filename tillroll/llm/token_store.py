"""Store a tokenised corpus as binary shards with random access to any token.

A store is a folder with ``shards/*.dac`` and the Parquet table ``index``, which holds each shard's start offset in the
corpus. Each task attempt writes its shards under unique names. Only shards from attempts that Spark accepts are
indexed, and the index is written last, so a lost executor leaves at worst orphaned files.

Shard layout, with numbers as little-endian 64-bit integers:

    b"TOKDAC01", document count, each document's token offset plus the final end offset, document ids,
    a null mask with one byte per document (1 if its id is null), the tokens as directly addressable codes
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    get,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tillroll.llm.addressable_codes import CodeReader, encode
from tillroll.llm.pieces import (
    PIECE_SLICE_BYTES,
    PieceCache,
    split_into_pieces,
    supports_word_splitting,
)
from tillroll.llm.spans import lengths_to_offsets, concat_ranges, utf8_bytes
from tillroll.llm.tasks import map_batches, map_texts, store
from tillroll.operators.joins import left_join_lookup
from tillroll.sources.folders import exists, hadoop_path, make_folder

SHARD_TOKENS = 1 << 22
_MAGIC = b"TOKDAC01"
_SHARDS_PER_TASK = 8
_TOKENS_PER_BATCH = 1 << 20
_PIECES_PER_CALL = 256


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. Its folder must be accessible to PyArrow from every executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenise each full text, append ``end_id``, and write all rows in ascending doc_id order to a new folder.

        A null or empty text encodes to just ``end_id``. Duplicate rows are kept, null ids sort last, and texts that
        share an id are ordered by their hash. Other columns are ignored, and empty input gives an empty store. A shard
        is closed soon after it reaches ``shard_tokens``, always at a document boundary.
        """
        spark = docs.sparkSession
        if exists(spark, folder):
            raise FileExistsError(f"{folder} exists already")
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        token_store = cls(spark, folder)
        make_folder(spark, f"{folder}/shards")

        # The tie-breakers let the sort spread a skewed id or a heavily duplicated row over several partitions.
        tie_breakers = [
            xxhash64("text").alias("tie"),
            spark_partition_id().alias("origin"),
        ]
        keyed = docs.select(col("doc_id").cast("bigint"), "text", *tie_breakers)
        ordered = keyed.orderBy(asc_nulls_last("doc_id"), "tie", "origin")
        write_task = partial(
            _write_shards, token_store._shard_folder(), definition, end_id, shard_tokens
        )
        schema = "task bigint, start bigint, n_tokens bigint, n_documents bigint, file string"
        shards = store(
            map_texts(ordered, write_task, schema, ["doc_id"], PIECE_SLICE_BYTES),
            "shards",
        )

        # Collects only one count per sort partition, regardless of the number of tokens.
        sizes = dict(shards.groupBy("task").agg(F.sum("n_tokens")).collect())
        starts = lengths_to_offsets(
            [sizes.get(task, 0) for task in range(max(sizes, default=0))]
        )
        task_start = get(
            from_json(lit(json.dumps(starts.tolist())), "array<bigint>"),
            col("task").cast("int"),
        )
        shards.withColumn("start", col("start") + task_start).drop(
            "task"
        ).write.parquet(f"{folder}/index")
        return token_store

    def index(self) -> DataFrame:
        """Read the index, with one row per shard: start, n_tokens, n_documents and file."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Read all documents: doc_id, start, n_tokens, and ``ids`` as little-endian unsigned 32-bit integers."""
        index = self.index()
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            index.count() // _SHARDS_PER_TASK,
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(
            index.repartition(n_partitions),
            partial(_read_documents, self._shard_folder()),
            schema,
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each corpus ``position`` (null if absent), decoding only the requested tokens."""
        start = col("start")
        stop = col("start") + col("n_tokens")
        position = col("position")
        blocks = sequence(floor(start / SHARD_TOKENS), floor((stop - 1) / SHARD_TOKENS))
        shards = self.index().select(
            explode(blocks).alias("block"), "file", "start", stop.alias("stop")
        )
        by_block = shards.groupBy("block").agg(
            collect_list(struct("file", "start", "stop")).alias("shards")
        )

        requests = positions.select(
            position.cast("bigint"), floor(position / SHARD_TOKENS).alias("block")
        )
        matched = get(
            F.filter(
                "shards",
                lambda shard: (shard["start"] <= position) & (position < shard["stop"]),
            ),
            0,
        )
        located = left_join_lookup(
            requests, store(by_block, "shard-blocks"), "block", "position"
        ).select(
            position,
            matched["file"].alias("file"),
            (position - matched["start"]).alias("place"),
        )
        read_task = partial(_read_tokens, self._shard_folder())
        return map_batches(
            located.sortWithinPartitions("position"),
            read_task,
            "position bigint, token_id bigint",
        )

    def _shard_folder(self) -> str:
        file_system, path = hadoop_path(self.spark, f"{self.folder}/shards")
        return file_system.makeQualified(path).toUri().toASCIIString()


class Shard:
    """An open shard. Document ``i`` has ``doc_ids[i]`` and the ``tokens`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        if file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("this file is not a token shard")
        n_documents = int.from_bytes(file.read(8), "little")
        self.offsets = np.frombuffer(file.read(8 * (n_documents + 1)), "<i8")
        ids = np.frombuffer(file.read(8 * n_documents), "<i8")
        self.doc_ids = pa.array(ids, mask=np.frombuffer(file.read(n_documents), bool))
        self.tokens = CodeReader(file, file.tell())


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    """Open a shard by URI or absolute path. Does not need Spark, so a training data loader can call it."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        yield Shard(file)


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, caching results so that a repeated piece is encoded only once."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._after_words = supports_word_splitting(json.loads(definition))
        self._packed_ids = PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text."""
        pieces, piece_ids, offsets = split_into_pieces(texts, self._after_words)
        packed, byte_offsets = utf8_bytes(
            pa.array(self._packed_ids(pieces), pa.large_binary())
        )
        starts = (byte_offsets // 4)[piece_ids]
        lengths = (np.diff(byte_offsets) // 4)[piece_ids]
        bounds = lengths_to_offsets(lengths)[offsets]
        return (
            np.insert(
                packed.view(np.uint32)[concat_ranges(starts, lengths)],
                bounds[1:],
                end_id,
            ),
            np.diff(bounds) + 1,
        )

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[batch_start : batch_start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, np.uint32).tobytes()
            bounds = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield from (packed[start:stop] for start, stop in pairwise(bounds.tolist()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return one encoder per Python worker, so that its cache is reused across the worker's tasks."""
    return TextEncoder(definition)


def _write_shards(
    folder: str,
    definition: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
):
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex
    start = 0
    encoded = (
        (batch["doc_id"], *_get_encoder(definition).encode(batch["text"], end_id))
        for batch in batches
    )
    for shard_idx, parts in enumerate(_group_into_shards(encoded, shard_tokens)):
        doc_ids, tokens, lengths = zip(*parts)
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        header = np.concatenate(
            [[len(doc_ids)], offsets, doc_ids.fill_null(0).to_numpy()]
        ).astype("<i8")
        file_name = f"{partition_id:07d}-{shard_idx:04d}-{attempt_id}.dac"
        file_system, path = FileSystem.from_uri(f"{folder}/{file_name}")
        with file_system.open_output_stream(path) as file:
            file.write(
                _MAGIC
                + header.tobytes()
                + doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
            )
            file.write(encode(np.concatenate(tokens)))
        yield [partition_id], [start], offsets[-1:], [len(doc_ids)], [file_name]
        start += int(offsets[-1])


def _group_into_shards(
    encoded: Iterator[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    parts, n_tokens = [], 0
    for doc_ids, tokens, lengths in encoded:
        # Copy the ids, because a slice would keep all the texts of its batch in memory.
        parts.append((pa.concat_arrays([doc_ids]), tokens, lengths))
        n_tokens += len(tokens)
        if n_tokens >= shard_tokens:
            yield parts
            parts, n_tokens = [], 0
    if n_tokens:
        yield parts


def _read_documents(folder: str, batches: Iterator[pa.RecordBatch]):
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_shard(f"{folder}/{entry['file']}") as shard:
            split_points = (
                np.flatnonzero(np.diff(shard.offsets[:-1] // _TOKENS_PER_BATCH)) + 1
            )
            for start, stop in pairwise(
                [0, *split_points.tolist(), len(shard.doc_ids)]
            ):
                offsets = shard.offsets[start : stop + 1]
                tokens = shard.tokens.between(int(offsets[0]), int(offsets[-1]))
                buffers = [
                    None,
                    pa.py_buffer(4 * (offsets - offsets[0])),
                    pa.py_buffer(tokens),
                ]
                ids = pa.Array.from_buffers(
                    pa.large_binary(), stop - start, buffers
                ).cast(pa.binary())
                yield shard.doc_ids[start:stop], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), ids


def _read_tokens(folder: str, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        tokens = []
        for file_name, requests in groupby(
            batch.to_pylist(), key=lambda request: request["file"]
        ):
            if file_name is None:
                tokens += [None for _ in requests]
                continue
            with open_shard(f"{folder}/{file_name}") as shard:
                tokens += [shard.tokens[request["place"]] for request in requests]
        yield batch["position"], pa.array(tokens, pa.int64())
