"""Benchmark passages inside training documents.

Documents are read in shards of a bounded number of words. Each shard gets an
FM-index over its words; every window of benchmark words is looked up by
backward search, its occurrences are located through sampled positions, and
overlapping occurrences merge into spans to remove. No data is shuffled.

Benchmark texts reach the tasks in blocks of bounded size, and every block is
searched in every shard, so a benchmark of any size is searched in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.fm_index import FmIndex
from delayscope.llm.words import ALPHANUMERIC, bounded_batches, owners, pieces, ranges, split_words, text_bytes

SHARD_BYTES = 1 << 20
BLOCK_BYTES = 32 << 20

RESULT = "n_words bigint, n_hit bigint, item_ids array<bigint>, spans array<struct<start:bigint,end:bigint>>"


def windows(items: list[tuple[int | None, str | None]], width: int) -> dict[str, np.ndarray]:
    """All distinct windows of the items as rows of word numbers, with the items each comes from.

    A window is ``width`` consecutive words; an item of fewer words is one
    window as a whole.
    """
    at, words, *_ = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    vocabulary, number = np.unique(words, return_inverse=True)
    n = np.diff(at)
    counts = np.where(n >= width, n - width + 1, (n > 0).astype(int))
    first, item = ranges(at[:-1], counts), np.repeat(np.arange(len(items)), counts)
    length = np.minimum(n[item], width)
    rows = np.zeros((len(first), width), np.int64)
    for k in range(width):  # the last word stands in the last column
        has = length > k
        rows[has, -1 - k] = number[first[has] + length[has] - 1 - k] + 1
    phrases, which = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    return {
        "vocabulary": vocabulary,
        "phrases": phrases,
        "lengths": (phrases > 0).sum(axis=1),
        "item": item[order],
        "item_at": np.searchsorted(which.ravel()[order], np.arange(len(phrases) + 1)),
        "ids": np.array([i for i, _ in items], dtype=object),
    }


def _occurrences(words: np.ndarray, at: np.ndarray, query: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, phrase)`` of every occurrence of the query's phrases among the words of a shard."""
    vocabulary = query["vocabulary"]
    if not len(vocabulary) or not len(words):
        return (np.zeros(0, np.int64),) * 3
    near = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    symbols = np.where(vocabulary[near] == words, near + 1, 0)
    # Words that no phrase has, and the ends of texts, become single breaks.
    kept = symbols > 0
    broken = np.zeros(len(words), bool)
    broken[1:] = ~kept[:-1]
    broken[at[:-1][at[:-1] < len(words)]] = True
    place = np.flatnonzero(kept)
    shift = np.cumsum(broken[place])
    if not len(place):
        return (np.zeros(0, np.int64),) * 3
    text = np.zeros(len(place) + int(shift[-1]), np.int64)
    origin = np.zeros(len(text), np.int64)
    text[np.arange(len(place)) + shift], origin[np.arange(len(place)) + shift] = symbols[place], place
    index = FmIndex(text)
    low, high = index.search(query["phrases"], query["lengths"])
    found = high - low
    phrase = np.repeat(np.arange(len(found)), found)
    return origin[index.locate(ranges(low, found))], query["lengths"][phrase], phrase


def _search(blocks: list):
    def shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        at, words, _, starts, ends = split_words(batch.column("text"), ALPHANUMERIC)
        doc = owners(at)
        delta = np.zeros(len(words) + 1, np.int64)
        items: dict[int, set] = {}
        for block in blocks:
            query = block.value
            start, length, phrase = _occurrences(words, at, query)
            np.add.at(delta, start, 1)
            np.add.at(delta, start + length, -1)
            pairs = np.unique(doc[start] * len(query["phrases"]) + phrase) if len(start) else start
            for d, p in zip((pairs // max(1, len(query["phrases"]))).tolist(), (pairs % max(1, len(query["phrases"]))).tolist()):
                own = query["item"][query["item_at"][p] : query["item_at"][p + 1]]
                items.setdefault(d, set()).update(query["ids"][own])
        hit = np.cumsum(delta[:-1]) > 0
        counts = np.bincount(doc[hit], minlength=batch.num_rows)
        # Spans in code points: a span breaks where a word is not hit or a text begins.
        data, text_at = text_bytes(batch.column("text"))
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        begins = np.append(True, ~hit[:-1] | (doc[1:] != doc[:-1]))[: len(hit)] & hit
        stops = np.append(~hit[1:] | (doc[1:] != doc[:-1]), True)[: len(hit)] & hit
        owner = doc[begins]
        origin = points[text_at[owner]]
        spans = pa.StructArray.from_arrays(
            [pa.array(points[starts[begins]] - origin), pa.array(points[ends[stops]] - origin)], names=["start", "end"]
        )
        span_at = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
        named = [sorted((x for x in items.get(i, ()) if x is not None)) for i in range(batch.num_rows)]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(np.diff(at)),
                pa.array(counts),
                pa.array(named, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(span_at, spans),
            ],
            names=["row", "n_words", "n_hit", "item_ids", "spans"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SHARD_BYTES):
            yield shard(batch)

    return run


def benchmark_blocks(benchmark: DataFrame, width: int, block_bytes: int = BLOCK_BYTES) -> list:
    """The benchmark's windows as broadcast blocks, each from at most about ``block_bytes`` of text."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = []
    for k in range(n_blocks):
        rows = items.where(part == k).collect()
        blocks.append(benchmark.sparkSession.sparkContext.broadcast(windows([(r.item_id, r.text) for r in rows], width)))
    return blocks


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int, keep: list[str] | None = None) -> DataFrame:
    """For every document, the benchmark passages of ``width`` words that it contains.

    Reads ``text`` of the documents, ``item_id`` and ``text`` of the benchmark.
    Returns the columns ``keep`` (``doc_id`` if not given) of every row, with ``n_words``,
    ``n_hit`` (words inside any occurrence), ``item_ids`` (items with an
    occurring window, ascending) and ``spans`` (the merged occurrences as
    code-point offsets). Words are runs of ASCII letters and digits and
    non-ASCII characters, compared with A-Z in lower case. Null and empty texts
    have no words. An empty benchmark hits nothing. A benchmark item without an
    id counts as hit words but is not listed.
    """
    bounded_batches(documents.sparkSession)
    blocks = benchmark_blocks(benchmark, width)
    row = F.struct(*[F.col(f"`{c}`") for c in keep or ["doc_id"]])
    rows = documents.select(row.alias("row"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(_search(blocks), f"row {rows.schema['row'].dataType.simpleString()}, {RESULT}")
    return found.select("row.*", "n_words", "n_hit", "item_ids", "spans")
