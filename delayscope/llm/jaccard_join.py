"""Documents whose word shingles overlap: an exact Jaccard join with groups of linked documents.

1. Every text becomes a set of hashed word shingles. Texts with equal sets form
   one class, so copies cost one row each from here on.
2. Two sets with a similarity of at least the threshold differ in a bounded
   number of shingles. The hash range is cut into so many parts that the two
   sets differ at most once in one of them, and agree on three of its quarters.
   Classes that agree on such a piece are joined into blocks; every link lies
   inside a block.
3. Common passages can chain many unlike sets into one large block. Two sets that
   reach the threshold also share one of their rarest shingles, so a large block
   is divided again by those.
4. Each block is cut into tiles of similar set size and bounded row count, and
   only tiles whose sizes can reach the threshold meet. Within a pair of tiles,
   hashed bitmaps bound the overlap from above, and the pairs left are decided
   by intersecting the sorted sets.
5. Connected components of the links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.words import SPACED, bounded_batches, has_bit, hash_filter, key_bits, mix, owners, pieces, ranges, saved, split_words, spread
from delayscope.operators.components import connected_components

TILE_ROWS = 1024
BITMAP_WORDS = 32
#: Counters for the shingles of large blocks. Shingles that share one look more frequent, which loses no link.
COUNTERS = 1 << 22
#: Part keys that a task packs at once, and those of one bucket, about.
PACKED_KEYS, BUCKET_KEYS = 1 << 20, 1 << 21
_SALTS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(at, shingles)``: the sorted distinct shingle hashes of every text, one after the other.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words_at, words, *_ = split_words(texts, SPACED)
    n_words = np.diff(words_at)
    counts = np.where(n_words >= width, n_words - width + 1, 0)
    first = ranges(words_at[:-1], counts)
    shingles = np.zeros(len(first), np.uint64)
    for k in range(width):
        shingles += words[first + k] * _SALTS[k]
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    whole = np.array(
        [sum(int(w) * int(s) for w, s in zip(words[words_at[i] : words_at[i + 1]], _SALTS)) + int(n_words[i]) for i in short],
        dtype=object,
    )
    owner = np.concatenate([owners(np.concatenate([[0], np.cumsum(counts)])), short])
    shingles = mix(np.concatenate([shingles, (whole % 2**64).astype(np.uint64)]))
    order = np.argsort(owner, kind="stable")
    owner, shingles = owner[order], shingles[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return np.searchsorted(owner[new], np.arange(len(texts) + 1)), shingles[new]


def size_bands(largest: int, num: int, den: int) -> np.ndarray:
    """Lower bounds of the size bands: two linked sets lie in the same band or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * den // num + 1)
    return np.array(bounds)


def part_keys(shingles: np.ndarray, bands: np.ndarray, num: int, den: int) -> np.ndarray:
    """Hashes of parts of one sorted set, for its own size band and the band below.

    Sets in a band of at most ``m`` shingles and their partners in it or one
    band above differ in at most ``d = m * (den - num) / num`` shingles. With
    more than ``d / 2`` parts, some part has one difference at most. Each part
    is cut into four quarters and hashed without each of them in turn, so one
    of the four hashes is shared. Parts with an empty hash are left out when
    more than ``d / 2`` others remain, because one of those is shared as well.
    """
    running = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(1)), out=running[1:])
    own = int(np.searchsorted(bands, len(shingles), side="right")) - 1
    keys = []
    for band in range(max(own - 1, 0), own + 1):
        differences = (int(bands[band + 1]) - 1) * (den - num) // num
        if not differences:
            continue
        parts = differences // 2 + 2 + differences // 32
        edges = np.arange(1, 4 * parts, dtype=np.uint64) * np.uint64(2**64 // (4 * parts))
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        quarter, size = (running[at[1:]] - running[at[:-1]]).reshape(-1, 4), np.diff(at).reshape(-1, 4)
        name = (np.arange(4 * parts) + band * 2**32).astype(np.uint64) * _SALTS[40]
        key = mix(quarter.sum(axis=1, keepdims=True) - quarter + mix(name).reshape(-1, 4))
        filled = (size.sum(axis=1, keepdims=True) > size).all(axis=1)
        keys.append((key[filled] if filled.sum() > differences // 2 else key).ravel())
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _class_ids(at: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    running = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ _SALTS[42]), out=running[1:])
    return mix(running[at[1:]] - running[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _classes(width: int):
    """Each row's set size and class; rows with equal sets are of one class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            at, shingles = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ref"), pa.array(np.diff(at)), pa.array(_class_ids(at, shingles))],
                names=["doc_id", "ref", "n_shingles", "class_id"],
            )

    return run


def _keyed(batches: Iterator[pa.RecordBatch], width: int, num: int, den: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The part keys of each class that a task meets, with the class of each key."""
    seen: set[int] = set()
    for batch in pieces(batches, "text"):
        at, shingles = shingle_sets(batch.column("text"), width)
        sizes, ids = np.diff(at), _class_ids(at, shingles)
        bands = size_bands(int(sizes.max(initial=0)) + 1, num, den)
        bands = np.append(bands, bands[-1] * den // num + 1)
        keys = []
        for i, name in enumerate(ids.tolist()):
            fresh = sizes[i] > 0 and name not in seen
            keys.append(part_keys(shingles[at[i] : at[i + 1]], bands, num, den) if fresh else np.zeros(0, np.uint64))
            seen.add(name)
        yield np.repeat(ids, [len(k) for k in keys]), np.concatenate([np.zeros(0, np.uint64), *keys])


def pack_keys(keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """The keys as one string of bytes for each bucket; a key that occurs more than twice is kept twice."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    keys = keys[keep]
    bucket = ((keys >> np.uint64(1)) // np.uint64(2**63 // n_buckets + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    data = [keys[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(keys)))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array(data, pa.binary())], names=["bucket", "keys"])


def _packed_keys(width: int, num: int, den: int, n_buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, keys in _keyed(batches, width, num, den):
            held.append(keys)
            n += len(keys)
            if n >= PACKED_KEYS:
                yield pack_keys(np.concatenate(held), n_buckets)
                held, n = [], 0
        if n:
            yield pack_keys(np.concatenate(held), n_buckets)

    return run


def repeated_keys(table: pa.Table) -> pa.Table:
    """The keys that occur more than once in a bucket."""
    keys = np.sort(np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64))
    return pa.table({"key": np.unique(keys[1:][keys[1:] == keys[:-1]]).view(np.int64)})


def _shared_keys(width: int, num: int, den: int, shared: Broadcast):
    """Class and key of the part keys that may be ``shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, keys in _keyed(batches, width, num, den):
            kept = has_bit(shared.value, keys)
            yield pa.RecordBatch.from_arrays([pa.array(owner[kept]), pa.array(keys[kept].view(np.int64))], names=["class_id", "key"])

    return run


def _sets(width: int, chosen: Broadcast):
    """The shingles of each row that may be ``chosen``; the join behind this decides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = (batch.filter(pa.array(has_bit(chosen.value, batch.column("ref").to_numpy()))) for batch in batches)
        for batch in pieces(likely, "text"):
            at, shingles = shingle_sets(batch.column("text"), width)
            data = [shingles[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("ref"), pa.array(_class_ids(at, shingles)), pa.array(np.diff(at)), pa.array(data, pa.binary())],
                names=["ref", "class_id", "size", "shingles"],
            )

    return run


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall to each counter."""
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
        counter, n = np.unique(shingles % np.uint64(COUNTERS), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(counter.astype(np.int32)), pa.array(n)], names=["counter", "n"])


def rarest(shingles: np.ndarray, counts: np.ndarray, num: int, den: int) -> np.ndarray:
    """So many of a set's rarest shingles that any set which reaches the threshold has one of them among its own.

    Both sets share at least ``num / den`` of their shingles. All sets rank
    shingles alike, so the first one shared is among those that either set can
    lack, or right behind them.
    """
    order = np.lexsort((shingles, counts[shingles % np.uint64(COUNTERS)]))
    return shingles[order[: len(shingles) - -(-len(shingles) * num // den) + 1]]


def _rare_keys(counts: Broadcast, num: int, den: int):
    """Class and key of the rarest shingles of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [rarest(np.frombuffer(x, np.uint64), counts.value, num, den) for x in batch.column("shingles").to_pylist()]
            owner = np.repeat(batch.column("class_id").to_numpy(), [len(k) for k in keys])
            found = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(found)], names=["class_id", "key"])

    return run


def _blocks(parts: DataFrame) -> DataFrame:
    """``class_id``, ``block`` and ``n_tiles`` of the classes that share a key, directly or through others.

    Each class is tied to the smallest class with that key. The smallest is found by an
    aggregation, which combines a frequent key's classes before the shuffle.
    """
    ends = parts.groupBy("key").agg(F.min("class_id").alias("least"), F.max("class_id").alias("greatest"))
    tied = parts.join(ends.where("least < greatest"), "key").where("class_id <> least")
    ties = saved(tied.select(F.col("class_id").alias("src"), F.col("least").alias("dst")).distinct(), "shingle-ties")
    ends = ties.select(F.col("src").alias("node")).union(ties.select(F.col("dst").alias("node")))
    blocks = connected_components(ends, ties)
    sizes = blocks.groupBy("component").agg(F.ceil(F.count("*") / TILE_ROWS).alias("n_tiles"))
    return blocks.join(sizes, "component").select(F.col("node").alias("class_id"), F.col("component").alias("block"), "n_tiles")


def _divided(sets: DataFrame, num: int, den: int) -> DataFrame:
    """The sets with those of large blocks in blocks that share rare shingles; sets that share none have no links and go."""
    large = sets.where("n_tiles > 1")
    if large.isEmpty():
        return sets
    found = large.select("shingles").mapInArrow(_tally, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    table = found.where("n > 1").toArrow()
    counts = np.ones(COUNTERS, np.uint16)
    counts[table["counter"].to_numpy()] = np.minimum(table["n"].to_numpy(), 0xFFFF)
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    keys = saved(large.select("class_id", "shingles").mapInArrow(_rare_keys(shared, num, den), "class_id bigint, key bigint"), "rare-shingles")
    return sets.where("n_tiles = 1").unionByName(large.drop("block", "n_tiles").join(_blocks(keys), "class_id"))


def _bitmaps(sets: list[np.ndarray], keep_one_in: int) -> np.ndarray:
    """One row of ``BITMAP_WORDS`` 64-bit words per set, with a bit for each kept shingle's hash."""
    out = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for row, s in zip(out, sets):
        kept = s[s % np.uint64(keep_one_in) == 0] if keep_one_in > 1 else s
        bit = kept >> np.uint64(40)
        np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64) % BITMAP_WORDS, np.uint64(1) << (bit & np.uint64(63)))
    return out


def linked_rows(sets: list[np.ndarray], side: np.ndarray, num: int, den: int) -> list[tuple[int, int]]:
    """Links that join all rows which the threshold connects; rows of one side do not meet unless there is only one.

    ``num / den`` is the threshold. Pairs that earlier links already join are
    not looked at again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side = [sets[i] for i in order], side[order]
    sizes = np.array([len(s) for s in sets])
    alone = len(np.unique(side)) == 1
    bits = _bitmaps(sets, max(1, int(sizes[-1]) // 1024))
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * den // num, side="right"))
        other = np.arange(i + 1, last)
        other = other[(group[other] != group[i]) & (alone | (side[other] != side[i]))]
        if not len(other):
            continue
        # Shingles of one set whose bit the other lacks cannot be shared.
        missing = np.bitwise_count(bits[i] & ~bits[other]).sum(axis=1, dtype=np.int64)
        beyond = np.bitwise_count(bits[other] & ~bits[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - missing, sizes[other] - beyond)
        for j in other[den * most >= num * (sizes[i] + sizes[other] - most)]:
            if group[i] == group[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if den * shared >= num * (sizes[i] + sizes[j] - shared):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def _tile_links(num: int, den: int):
    def run(table: pa.Table) -> pa.Table:
        names = table.column("class_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        links = linked_rows(sets, table.column("side").to_numpy(), num, den) if len(sets) > 1 else []
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"src": names[a], "dst": names[b]})

    return run


def _tile_pairs(members: DataFrame, num: int, den: int) -> DataFrame:
    """Each set once for every pair of tiles it takes part in.

    A block within the tile size is one tile. A larger one is cut by size band
    and hash, and a tile meets those of its own band and the band above.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(den / num)) + F.lit(1e-9)).cast("int")
    tile = F.pmod(F.xxhash64("class_id"), F.col("n_tiles")).cast("int")
    alone = F.col("n_tiles") == 1
    others = F.sequence(F.lit(0), F.col("n_tiles").cast("int") - 1)

    def name(low_band, low, high_band, high):
        return F.concat_ws("-", low_band, low, high_band, high)

    b, t = F.col("band"), F.col("tile")
    pairs = F.concat(
        F.transform(others, lambda o: name(b, F.least(t, o), b, F.greatest(t, o))),
        F.transform(others, lambda o: name(b, t, b + 1, o)),
        F.transform(others, lambda o: name(b - 1, o, b, t)),
    )
    side = F.when(alone, 0).otherwise(b * F.col("n_tiles").cast("int") + t)
    pair = F.explode(F.when(alone, F.array(F.lit(""))).otherwise(pairs))
    return members.withColumns({"band": band, "tile": tile}).select("block", pair.alias("pair"), side.alias("side"), "class_id", "shingles")


def _reference() -> Column:
    """A key for every row, from its id and text; only repeated rows share it."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _first(id_column: str) -> Column:
    """The reference of the row with the smallest id; of rows without ids that of the smallest reference."""
    return F.min_by("ref", F.struct(F.col(id_column).isNull(), F.col(id_column), F.col("ref")))


def link_groups(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` per cent.

    Reads ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links reach. Words are runs of anything but ASCII white space, with A-Z in
    lower case. Null and empty texts have no shingles and stand alone. Repeated
    rows are copies of each other. A null ``doc_id`` belongs to its text's group
    and never names one unless all ids in it are null.
    """
    return _grouped(documents, width, percent).select("doc_id", "n_shingles", "component_id")


def one_per_group(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The documents with all but one of each linked group removed; the smallest ``doc_id`` stays.

    Of repeated rows one stays, and different texts under one id are judged each
    on its own. Texts without words are kept.
    """
    rows = _grouped(documents, width, percent).withColumn("id", F.coalesce("doc_id", F.lit(0)))
    same = rows.groupBy("id", "ref").agg(F.count("*").alias("n"), F.min("group_ref").alias("group_ref"))
    # Most documents are neither linked nor repeated and stay where they are.
    unsure = saved(same.where("n > 1 or ref <> group_ref").select("id", "ref", (F.col("ref") == F.col("group_ref")).alias("stays")), "group-copies")
    keyed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"), _reference().alias("ref")
    ).withColumn("unsure", hash_filter(unsure, "ref")(F.col("ref")))
    decided = keyed.where("unsure").join(unsure, ["id", "ref"], "left").where("coalesce(stays, true)").dropDuplicates(["id", "ref"])
    return keyed.where("not unsure").select("row.*").union(decided.select("row.*"))


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """All document rows with ``ref``, ``n_shingles``, ``component_id`` and ``group_ref``, the ``ref`` of the group's row with the smallest id."""
    bounded_batches(documents.sparkSession)
    num, den = percent, 100
    texts = spread(documents, "doc_id", "text").withColumn("ref", _reference())
    rows = saved(texts.mapInArrow(_classes(width), "doc_id bigint, ref bigint, n_shingles bigint, class_id bigint"), "shingle-classes")

    # Keys of parts that occur more than once. There is about one key for each word, so keys travel
    # packed, without their classes; copies in different tasks repeat keys too and are told apart below.
    n_buckets = 1 + (rows.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_KEYS
    packed = texts.select("text").mapInArrow(_packed_keys(width, num, den, n_buckets), "bucket bigint, keys binary")
    repeated = saved(packed.groupBy("bucket").applyInArrow(repeated_keys, "key bigint"), "repeated-parts")
    # Classes that agree on a part.
    likely = texts.select("text").mapInArrow(_shared_keys(width, num, den, key_bits(repeated, F.col("key"))), "class_id bigint, key bigint")
    blocks = _blocks(saved(likely.join(repeated, "key", "left_semi"), "shared-parts"))

    # One text stands for each class of a block.
    nonempty = rows.where("n_shingles > 0")
    firsts = saved(nonempty.groupBy("class_id").agg(F.min("doc_id").alias("first_id"), _first("doc_id").alias("ref"), F.count("*").alias("n")), "class-firsts")
    chosen = saved(blocks.join(firsts, "class_id").select("ref", "block", "n_tiles"), "class-texts")
    # One Python step for each task: a second would keep twice as many worker processes in memory.
    likely = texts.select("ref", "text").mapInArrow(_sets(width, key_bits(chosen, F.col("ref"))), "ref bigint, class_id bigint, size bigint, shingles binary")
    sets = _divided(saved(likely.join(chosen, "ref"), "block-sets"), num, den)
    links = saved(
        _tile_pairs(sets, num, den).groupBy("block", "pair").applyInArrow(_tile_links(num, den), "src bigint, dst bigint"),
        "shingle-links",
    )
    ends = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node")))
    joined = connected_components(ends, links).withColumnRenamed("node", "class_id")
    named = joined.join(firsts, "class_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"), _first("first_id").alias("group_ref"))
    linked = named.join(smallest, "component").select("class_id", "component_id", "group_ref")
    # Classes of one document without links need no lookup.
    copies = firsts.where("n > 1").join(linked, "class_id", "left_anti").select("class_id", F.col("first_id").alias("component_id"), F.col("ref").alias("group_ref"))
    groups = saved(linked.union(copies), "shingle-groups")
    filled = F.col("n_shingles") > 0
    return rows.join(groups, "class_id", "left").select(
        "doc_id",
        "ref",
        "n_shingles",
        F.when(filled, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(filled, F.coalesce("group_ref", "ref")).otherwise(F.col("ref")).alias("group_ref"),
    )
