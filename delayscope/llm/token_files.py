"""Token ids of a corpus as compact files: Huffman-coded blocks in ascending document order.

A token store is a folder with two tables. ``codes`` holds each id's code
length, from which the canonical code follows. ``blocks`` holds rows of up to
``BLOCK_IDS`` ids: the documents in the block with their token counts, the
coded bytes, and the bit offset of every 256th id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.llm.huffman import CHECKPOINT, Code, code_lengths
from delayscope.llm.token_ids import PieceEncoder
from delayscope.llm.words import bounded_batches, pieces, saved, spread

BLOCK_IDS = 1 << 20
_encoders: dict[int, PieceEncoder] = {}

BLOCKS = (
    "part int, block int, doc_ids array<bigint>, n_tokens array<bigint>, data binary, "
    "byte_at array<bigint>, mark_at array<bigint>, marks array<bigint>"
)


def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per Python worker, so its cache serves all tasks the worker runs."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def _lists(at: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.astype(np.int64), kind))


def _tokenize(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in pieces(batches, "text", 1 << 19):
            at, ids = encoder.encode(batch.column("text"))
            ids = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
            data = [ids[a:b].astype("<u4" if ids.max(initial=0) > 0xFFFF else "<u2").tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)), pa.array(data, pa.binary())], names=["doc_id", "n_tokens", "ids"]
            )

    return run


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``(at, ids)`` of rows that hold their ids as 2 or 4 bytes each."""
    counts = batch.column("n_tokens").to_numpy()
    rows = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for x, n in zip(batch.column("ids").to_pylist(), counts)]
    return np.concatenate([[0], np.cumsum(counts)]), np.concatenate([np.zeros(0, np.uint32), *rows]).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # All texts are encoded by now, and workers live on into later jobs.
    _encoders.clear()
    total = np.zeros(0, np.int64)
    for batch in pieces_of_ids(batches):
        n = np.bincount(_joined(batch)[1], minlength=len(total))
        n[: len(total)] += total
        total = n
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


def pieces_of_ids(batches: Iterator[pa.RecordBatch], size: int = BLOCK_IDS) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` ids, one row at least."""
    for batch in batches:
        at = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())])
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _blocks(code: Code):
    """Documents in order as coded blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in pieces_of_ids(batches):
            at, ids = _joined(batch)
            data, byte_at, mark_at, marks = code.encode(at, ids)
            rows = np.array([0, batch.num_rows])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([block], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(rows, pa.int32()), batch.column("doc_id")),
                    pa.ListArray.from_arrays(pa.array(rows, pa.int32()), batch.column("n_tokens")),
                    pa.array([data], pa.binary()),
                    *[_lists(np.array([0, len(x)]), x, pa.int64()) for x in (byte_at, mark_at, marks)],
                ],
                names=["part", "block", "doc_ids", "n_tokens", "data", "byte_at", "mark_at", "marks"],
            )
            block += 1

    return run


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Tokenizes every whole text and writes a token store to the new folder ``path``.

    Reads ``doc_id`` and ``text``; a null text is empty. Each document ends with
    ``end_id``. Documents follow each other in ascending ``doc_id`` (nulls
    first); repeated ids keep their rows. ``tokenizer_file`` is a byte-level
    tokenizer in the tokenizers library's JSON format. An empty table gives an
    empty store.
    """
    spark = documents.sparkSession
    bounded_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    with_ids = spread(documents, "doc_id", "text").mapInArrow(_tokenize(tokenizer, end_id), "doc_id bigint, n_tokens bigint, ids binary")
    rows = saved(with_ids, "token-ids", compression="zstd")
    # One row per id of the vocabulary at most.
    counts = rows.select("n_tokens", "ids").mapInArrow(_count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    lengths = code_lengths(counts["n"].to_numpy())
    codes = [(int(i), int(n)) for i, n in zip(counts["id"], lengths)]
    spark.createDataFrame(codes, "id bigint, n_bits int").coalesce(1).write.parquet(f"{path}/codes")
    # Ids are coded once their documents are in order: Spark computes the rows twice to find the ranges.
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(Code(counts["id"].to_numpy(), lengths)), BLOCKS).write.parquet(f"{path}/blocks")


def _unpack(code: Code):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts, byte_at = np.array(row["n_tokens"]), np.array(row["byte_at"])
                mark_at, marks = np.array(row["mark_at"]), np.array(row["marks"], np.int64)
                runs = np.diff(mark_at)
                starts = marks + np.repeat(8 * byte_at[:-1], runs)
                order = np.arange(len(marks)) - np.repeat(mark_at[:-1], runs)
                in_run = np.minimum(CHECKPOINT, np.repeat(counts, runs) - order * CHECKPOINT)
                ids = code.decode(np.frombuffer(row["data"], np.uint8), starts, in_run).astype("<u4")
                at = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["block_start"] + at[:-1]),
                        pa.array(counts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids, the end id included, as little-endian unsigned
    32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").toArrow().to_pandas()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("n").over(before("part", "block")), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(parts, "part").select("part", "block", (F.col("part_start") + F.col("inside")).alias("block_start"))
    code = Code(codes["id"].to_numpy(), codes["n_bits"].to_numpy())
    # One small row per block, so the coded bytes stay where they are read.
    return blocks.join(F.broadcast(starts), ["part", "block"]).mapInArrow(_unpack(code), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
