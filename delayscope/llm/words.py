"""Word splitting and hashing over whole Arrow text columns.

The bytes of a column are classified with one table lookup, and every word
gets a 64-bit polynomial hash from running sums, so no step loops over words
in Python. All separators are ASCII, so UTF-8 text needs no decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.session import fresh_dir

#: Text bytes handled at once; a longer single text is handled alone.
PIECE_BYTES = 1 << 18

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def fold_table(separators: bytes) -> np.ndarray:
    """A lookup from byte to lower-cased byte, with 0 for every separator."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space. A NUL character counts as text.
SPACED = fold_table(WHITE_SPACE)
SPACED[0] = 1
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = fold_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * PIECE_BYTES)
        inverse = pow(_MULTIPLIER, -1, 2**64)
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column (null: empty) and where each text begins, with the end last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, starts, data = texts.buffers()
    if starts is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``size`` bytes, one row at least."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last
    # A worker process serves later tasks too; what this one no longer needs goes back.
    pa.default_memory_pool().release_unused()


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each pair."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts])


def split_words(texts: pa.Array, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(at, hashes, folded, starts, ends)`` of all words of a text column.

    Text ``i`` owns the words ``at[i]`` to ``at[i + 1]``; ``folded`` are the
    lower-cased bytes that ``starts`` and ``ends`` point into.
    """
    data, bounds = text_bytes(texts)
    folded = fold[data]
    inside = np.zeros(len(folded) + 2, bool)
    inside[1:-1] = folded != 0
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(folded))]
    first[cut] = inside[1:-1][cut]
    last[cut - 1] = inside[1:-1][cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(starts, bounds), segment_hashes(folded, starts, ends), folded, starts, ends


def owners(at: np.ndarray) -> np.ndarray:
    """The text that owns each item, from the bounds of the texts."""
    return np.repeat(np.arange(len(at) - 1), np.diff(at))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers ``start .. start + count - 1``, one range after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def bounded_batches(spark: SparkSession) -> None:
    """Sends a thousand texts or 4 MB at a time to Python, so that long ones do not add up in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The rows written to a new table in the cluster's shared folder and read back.

    Later steps read the table, so a lost executor never repeats the work
    before it, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def key_bits(keys: DataFrame, key: Column) -> Broadcast:
    """One bit for each 64-bit key, by its last bits, in a shared bitmap of at most 16 MB.

    A key that is in ``keys`` is always found. With more keys than the bitmap can
    tell apart, more others are found too.
    """
    bits = 1 << min(27, max(16, (16 * keys.count()).bit_length()))
    slots = keys.select(key.bitwiseAND(bits - 1).alias("slot"))
    word = F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
    found = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(word).toArrow().to_pandas()
    table = np.zeros(bits >> 6, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"]
    return keys.sparkSession.sparkContext.broadcast(table)


def has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit in a bitmap of ``key_bits``."""
    slot = keys.astype(np.int64) & (64 * len(table) - 1)
    return table[slot >> 6] >> (slot & 63) & 1 == 1


def hash_filter(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test for "may be one of the keys", which never misses a key.

    It spares most rows of a large table the shuffle of an exact join, which
    still decides.
    """
    shared = key_bits(keys, F.xxhash64(F.col(column)))

    @F.arrow_udf("boolean")
    def held(hashed: pa.Array) -> pa.Array:
        return pa.array(has_bit(shared.value, hashed.to_numpy()))

    return lambda key: held(F.xxhash64(key))


def spread(documents: DataFrame, *columns: str) -> DataFrame:
    """The named columns of the documents, texts cast to string and ids to long."""
    kinds = {"text": "string", "doc_id": "bigint"}
    return documents.select(*[F.col(f"`{c}`").cast(kinds[c]).alias(c) if c in kinds else F.col(f"`{c}`") for c in columns])
