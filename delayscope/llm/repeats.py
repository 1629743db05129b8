"""Finding long byte strings that occur more than once anywhere in a corpus, and removing them.

A string of ``length`` bytes is called a window. Every window holds one anchor:
the ``ANCHOR``-byte string in it with the smallest hash, the first of equal ones.
Equal windows have equal anchors, so:

1. anchors are counted, and windows whose anchor occurs once are done;
2. neighbouring windows with the same repeated anchor form a stretch of text,
   and the distinct stretches of an anchor meet in one task;
3. that task indexes its stretches: their Burrows-Wheeler transform falls into
   few runs where text repeats, only suffixes at the ends of runs are compared,
   and all other match lengths follow from their neighbour in the text;
4. windows matched by another one are marked in all documents that hold their
   stretch, and marked bytes are cut out.

An anchor with very many distinct stretches is split by longer strings that
enclose it, so that no task has to hold all of them. At the last split the
string is the window itself, and all its stretches are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.fm_index import suffix_order
from delayscope.llm.words import bounded_batches, has_bit, hash_filter, key_bits, mix, pieces, ranges, saved, segment_hashes, text_bytes

ANCHOR = 50
#: Distinct stretches of one string that a task may hold.
MOST_STRETCHES = 20_000
#: Text that one index covers, in bytes.
INDEX_BYTES = 4 << 20
PIECE_BYTES = 4 << 20
_PLACE_BITS = np.uint64(31)


def anchors(data: np.ndarray, at: np.ndarray, length: int, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: first and last window, the anchor's place and its hash."""
    span = length - anchor + 1
    sizes = np.diff(at)
    windows = ranges(at[:-1], np.maximum(sizes - length + 1, 0))
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    places = np.arange(len(data) - anchor + 1)
    hashes = segment_hashes(data, places, places + anchor)
    # The place breaks ties, so one minimum finds the first smallest hash.
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    own = (least[windows] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(own), bool)
    new[1:] = own[1:] != own[:-1]
    heads = np.flatnonzero(new)
    last = windows[np.append(heads[1:], len(windows)) - 1]
    return windows[heads], last, own[heads], hashes[own[heads]]


def stretches(data: np.ndarray, at: np.ndarray, length: int, repeated: np.ndarray, crowded: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """``(first, last, key, final)`` of all stretches whose anchor is repeated, split where their key is crowded.

    ``final`` tells that the key is a whole window.
    """
    first, last, place, key = anchors(data, at, length)
    kept = has_bit(repeated, key)
    first, last, place, key = first[kept], last[kept], place[kept], key[kept]
    low, high = place - (length - ANCHOR), place
    for bits in crowded:
        split = has_bit(bits, key) & (low < high)
        middle = low + (high - low) // 2
        parts = [(first[~split], last[~split], low[~split], high[~split], key[~split])]
        for a, b in ((low[split], middle[split]), (middle[split] + 1, high[split])):
            begin, end = np.maximum(first[split], a), np.minimum(last[split], b)
            some = begin <= end
            a, b, begin, end = a[some], b[some], begin[some], end[some]
            parts.append((begin, end, a, b, mix(segment_hashes(data, b, a + length) ^ (b - a).astype(np.uint64))))
        first, last, low, high, key = (np.concatenate(x) for x in zip(*parts))
    return first, last, key, low == high


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """``(batch, data, at, offset)``: bytes of some texts, or of a part of one long text that begins at ``offset``.

    The parts of a long text overlap so that each window lies in exactly one.
    """
    for batch in pieces(batches, "text", PIECE_BYTES):
        data, at = text_bytes(batch.column("text"))
        if len(data) <= 2 * PIECE_BYTES:
            yield batch, data, at, 0
            continue
        for offset in range(0, len(data), PIECE_BYTES):
            part = data[offset : offset + PIECE_BYTES + length - 1]
            yield batch, part, np.array([0, len(part)]), offset


def _count_anchors(length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, at, _ in _parts(batches, length):
            keys, n = np.unique(anchors(data, at, length)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return count


def _bytes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts, ends - starts)])])


def _find_stretches(length: int, repeated: Broadcast, crowded: list[Broadcast], with_text: bool):
    """The places of all stretches, or the bytes of each distinct one with how often it was seen."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at, offset in _parts(batches, length):
            first, last, key, whole = stretches(data, at, length, repeated.value, [b.value for b in crowded])
            content = segment_hashes(data, first, last + length)
            if with_text:
                _, rows, n = np.unique(mix(key) ^ content, return_index=True, return_counts=True)
                key, content = key[rows], content[rows]
                found = {"n": pa.array(n), "stretch": _bytes_of(data, first[rows], last[rows] + length)}
            else:
                row = np.searchsorted(at, first, side="right") - 1
                found = {"start": pa.array(first - at[row] + offset), "whole": pa.array(whole)}
                found |= {c: batch.column(c).take(pa.array(row)) for c in ("id", "digest")}
            found = {"key": pa.array(key.view(np.int64)), "content": pa.array(content.view(np.int64))} | found
            yield pa.RecordBatch.from_arrays(list(found.values()), names=list(found))

    return find


class RunLengthIndex:
    """The run-compressed Burrows-Wheeler transform of some texts, with the places of its run ends.

    ``match_lengths`` streams over the texts in their order and tells for each
    place how long its longest match elsewhere in them is.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray):
        sizes = np.diff(at)
        self.begins = at[:-1] + np.arange(len(sizes))
        # 1 closes a text and 0 the whole, so that no two suffixes are equal.
        self.symbols = np.ones(len(data) + len(sizes) + 1, np.int16)
        self.symbols[-1] = 0
        self.symbols[ranges(self.begins, sizes)] = data.astype(np.int16) + 2
        n = len(self.symbols)
        packed, padded = np.zeros(n, np.int64), np.append(self.symbols, np.zeros(7, np.int16))
        for k in range(7):
            packed = packed * 258 + padded[k : k + n]
        self.order = suffix_order(packed, 7)
        before = self.symbols[self.order - 1]
        self.run_starts = np.flatnonzero(before[1:] != before[:-1]) + 1

    def match_lengths(self) -> np.ndarray:
        """The longest match of each place up to the end of its text, with any other place.

        Matches are compared at the starts of runs and of texts. Within a run
        two sorted neighbours follow the same symbol, so their match is that of
        the places before them, less one.
        """
        n = len(self.order)
        row = np.empty(n, np.int64)
        row[self.order] = np.arange(n)
        rows = np.unique(np.concatenate([self.run_starts, row[self.begins]]))
        rows = rows[rows > 0]
        places, others = self.order[rows], self.order[rows - 1]
        common, live, k = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(live):
            # Texts end with a symbol that never counts as a match, so no comparison leaves them.
            symbol = self.symbols[places[live] + k]
            live = live[(symbol > 1) & (symbol == self.symbols[np.minimum(others[live] + k, n - 1)])]
            k += 1
            common[live] = k
        known = np.zeros(n, np.int64)
        known[places] = common
        start = np.zeros(n, np.int64)
        start[places] = places
        start = np.maximum.accumulate(start)
        above = np.maximum(known[start] - (np.arange(n) - start), 0)
        # A match with the next suffix is that suffix's match with this one.
        sorted_above = np.append(above[self.order], 0)
        return np.maximum(above, sorted_above[row + 1])


def _match(length: int):
    """The windows of a task's stretches that occur more than once, as runs ``low .. high`` within each stretch."""

    def match(table: pa.Table) -> pa.Table:
        texts = table.column("stretch").combine_chunks().cast(pa.large_binary())
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, at = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]
        index = RunLengthIndex(data, at)
        windows = np.diff(at) - length + 1
        places = ranges(index.begins, windows)
        owner = np.repeat(np.arange(len(windows)), windows)
        found = (index.match_lengths()[places] >= length) | (table.column("n").to_numpy() > 1)[owner]
        places, owner = places[found], owner[found]
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = (np.diff(places) > 1) | (np.diff(owner) > 0)
        heads = np.flatnonzero(new)
        first, last = heads[:-1], heads[1:] - 1
        rows = owner[first]
        runs = {"low": places[first] - index.begins[rows], "high": places[last] - index.begins[rows]}
        return pa.table({c: table.column(c).take(pa.array(rows)) for c in ("key", "content")} | {k: pa.array(v) for k, v in runs.items()})

    return match


def repeated_windows(texts: DataFrame, length: int, most: int = MOST_STRETCHES) -> DataFrame:
    """Runs of windows that also occur elsewhere: ``id``, ``digest``, ``low`` and ``high``, the first and last start.

    ``texts`` has ``id``, ``digest`` and ``text``.
    """
    bounded_batches(texts.sparkSession)
    counted = texts.select("text").mapInArrow(_count_anchors(length), "key bigint, n bigint")
    repeated = saved(counted.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"), "repeated-anchors")
    repeated, crowded = key_bits(repeated, F.col("key")), []
    while True:
        find = _find_stretches(length, repeated, crowded, with_text=False)
        places = saved(texts.mapInArrow(find, "key bigint, content bigint, start bigint, whole boolean, id bigint, digest bigint"), "stretch-places")
        kinds = places.select("key", "content", "whole").distinct().groupBy("key").agg(F.count("*").alias("n"), F.bool_or("whole").alias("whole"))
        kinds = saved(kinds, "stretch-keys")
        split = kinds.where((F.col("n") > most) & ~F.col("whole"))
        if split.isEmpty():
            break
        crowded.append(key_bits(split, F.col("key")))
    tasks = max(1, (kinds.agg(F.sum("n")).first()[0] or 0) * 2 * length // INDEX_BYTES)
    find = _find_stretches(length, repeated, crowded, with_text=True)
    distinct = (
        texts.select("text").mapInArrow(find, "key bigint, content bigint, n bigint, stretch binary")
        .groupBy("key", "content").agg(F.sum("n").alias("n"), F.first("stretch").alias("stretch"))
    )
    runs = distinct.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInArrow(_match(length), "key bigint, content bigint, low bigint, high bigint")
    return places.join(saved(runs, "repeated-stretches"), ["key", "content"]).select(
        "id", "digest", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                low, high = (runs.values.field(c).to_numpy() for c in ("low", "high"))
                order = np.argsort(low, kind="stable")
                low, end = low[order], np.maximum.accumulate(high[order] + length)
                first = np.append(True, low[1:] > end[:-1])
                low, end = low[first], end[np.append(first[1:], True)]
                spans.append([{"start": a, "end": b} for a, b in zip(low.tolist(), end.tolist())])
                left = np.append(0, end), np.append(low, len(data))
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(*left)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    return cut


def remove_repeats(documents: DataFrame, length: int = 200, most: int = MOST_STRETCHES) -> DataFrame:
    """Texts without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``n_bytes`` of the UTF-8 text, the removed ``spans`` (``start``, ``end``) and
    the ``kept`` bytes, which may begin or end within a character. Strings are
    judged on the texts as they were, occurrences may overlap, and none crosses
    texts. A null text is empty; texts shorter than ``length`` stay; of repeated
    rows none is spared; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    # Rows of one id and text share their runs.
    texts = texts.withColumn("id", F.coalesce("doc_id", F.lit(0))).withColumn("digest", F.xxhash64("text"))
    found = repeated_windows(texts.select("id", "digest", "text"), length, most)
    runs = saved(found.groupBy("id", "digest").agg(F.collect_list(F.struct("low", "high")).alias("runs")), "repeated-runs")
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("bigint")).withColumn("hit", hash_filter(runs, "digest")(F.col("digest")))
    spans = "array<struct<start: bigint, end: bigint>>"
    untouched = ["doc_id", "n_bytes", F.array().cast(spans).alias("spans"), F.col("text").cast("binary").alias("kept")]
    hit = texts.where("hit").join(runs, ["id", "digest"], "left")
    cut = hit.where("runs IS NOT NULL").select("doc_id", "n_bytes", F.col("text").cast("binary").alias("text"), "runs")
    cut = cut.mapInArrow(_cut(length), f"doc_id bigint, n_bytes bigint, spans {spans}, kept binary")
    return texts.where("not hit").select(*untouched).union(cut).union(hit.where("runs IS NULL").select(*untouched))
