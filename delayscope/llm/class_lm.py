"""A class-based word bigram model: exchange clustering and log probabilities of whole texts.

Words are grouped into classes so that a class predicts the next one well. The
probability of a word is that of its class after the class before it, times
that of the word within its class.

1. The most frequent words, and groups of all others with the same ending, are
   exchanged between classes one at a time. This gives every word a first class.
2. Every training word is counted with the classes before it, and exchange
   sweeps over these counts move each word to the class that suits it best. The
   counts are then taken anew with the classes found.

Only words that training never saw keep the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.words import SPACED, bounded_batches, owners, pieces, saved, segment_hashes, split_words, spread

#: Words with a symbol of their own in the first step, symbols for the endings of all other words, and classes.
OWN_SYMBOLS = 1000
ENDINGS = 500
CLASSES = 48
SYMBOLS = 1 + OWN_SYMBOLS + ENDINGS  # symbol 0 is the end of a text
#: Words whose count and class every task holds, most frequent first; those of all other words are joined.
#: As the word before, one of the others counts with the class of its ending.
HELD_COUNTS = 1 << 18
#: Times the words are counted with the classes before them, and sweeps after each count. A sweep moves every other word.
COUNTS, SWEEPS = 2, 2
#: A word moves only if that raises the log likelihood by more than it costs to name a class. Rare words
#: would otherwise follow the few places where they happen to stand.
MOVE_COST = float(np.log(CLASSES))
#: Stands for the end of a text among hashed words.
END = 0
PIECE = 4 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(at, words, endings)`` with hashed words and the hashed last three bytes of each."""
    at, words, folded, starts, ends = split_words(texts, SPACED)
    endings = segment_hashes(folded, np.maximum(ends - 3, starts), ends) % np.uint64(ENDINGS)
    return at, words.view(np.int64), endings.astype(np.int32)


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    words, endings, counts = (np.concatenate(x) for x in zip(*parts))
    distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
    return distinct, endings[first], np.bincount(which, counts, len(distinct)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[np.ndarray, ...]] = []

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(parts)], names=["word", "ending", "n"])

    for batch in pieces(batches, "text", PIECE):
        _, words, endings = _words(batch.column("text"))
        parts.append(_merged([(words, endings, np.ones(len(words), np.int64))]))
        if sum(len(p[0]) for p in parts) > 3_000_000:
            yield flush()
            parts = []
    if parts:
        yield flush()


def _symbols(words: np.ndarray, endings: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Symbol of each word; ``own`` are the sorted hashes of the words that have one to themselves."""
    if not len(own):
        return 1 + OWN_SYMBOLS + endings.astype(np.int64)
    near = np.minimum(np.searchsorted(own, words), len(own) - 1)
    return np.where(own[near] == words, 1 + near, 1 + OWN_SYMBOLS + endings)


def _with_ends(at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The symbols of all texts in a row, each text closed by the end symbol."""
    return np.insert(symbols, at[1:], 0)


def _pairs(own):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for batch in pieces(batches, "text", PIECE):
            at, words, endings = _words(batch.column("text"))
            line = _with_ends(at, _symbols(words, endings, own.value))
            total += np.bincount(np.append(0, line[:-1]) * SYMBOLS + line, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    return run


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, n_classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """Class of each symbol, by moving one symbol at a time to the class that raises the likelihood most.

    ``pairs[a, b]`` counts ``b`` right after ``a``. Stops after a sweep without
    a move, or after ``sweeps``.
    """
    pairs = pairs.astype(np.float64)
    n = len(pairs)
    out, into = pairs.sum(axis=1), pairs.sum(axis=0)
    order = np.argsort(-into, kind="stable")
    of = np.zeros(n, np.int64)
    of[order] = np.arange(n) % n_classes
    member = np.eye(n_classes)[of]
    table, follow, precede = member.T @ pairs @ member, pairs @ member, (member.T @ pairs).T
    rows, columns = table.sum(axis=1), table.sum(axis=0)
    for _ in range(sweeps):
        moves = 0
        for w in order.tolist():
            old, self_pair = of[w], pairs[w, w]
            r, c = follow[w].copy(), precede[w].copy()
            r[old] -= self_pair
            c[old] -= self_pair
            table[old] -= r
            table[:, old] -= c
            table[old, old] -= self_pair
            rows[old] -= out[w]
            columns[old] -= into[w]
            gain = (_h(table + r) - _h(table)).sum(axis=1) + (_h(table + c[:, None]) - _h(table)).sum(axis=0)
            own = table.diagonal()
            gain += _h(own + r + c + self_pair) + _h(own) - _h(own + r) - _h(own + c)
            gain -= _h(rows + out[w]) - _h(rows) + _h(columns + into[w]) - _h(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += r
            table[:, new] += c
            table[new, new] += self_pair
            rows[new] += out[w]
            columns[new] += into[w]
            if new != old:
                moves += 1
                of[w] = new
                follow[:, old] -= pairs[:, w]
                follow[:, new] += pairs[:, w]
                precede[:, old] -= pairs[w]
                precede[:, new] += pairs[w]
        if not moves:
            break
    return of


class Lookup:
    """Count and class of the words that every task holds, and the class of every ending."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, classes: np.ndarray, ending_classes: np.ndarray, ahead: np.ndarray | None = None):
        """``words`` are sorted. ``ahead`` are their classes as the word before another, if they differ."""
        self.words, self.counts, self.classes, self.ending_classes = words, counts, classes, ending_classes
        self.ahead = classes if ahead is None else ahead

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(held, counts, classes, ahead)`` of words; one that is not held has a count of 0 and its ending's class."""
        near = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held, other = self.words[near] == words, self.ending_classes[endings]
        return held, np.where(held, self.counts[near], 0), np.where(held, self.classes[near], other), np.where(held, self.ahead[near], other)

    def line(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """``(at, words, held, counts, classes, before)`` of all tokens, ends included; ``before`` is the class ahead of each."""
        at, words, endings = _words(texts)
        words, endings = _with_ends(at, words), _with_ends(at, endings)
        held, counts, classes, ahead = self.find(words, endings)
        before = np.append(self.find(np.array([END]), np.array([0]))[3], ahead[:-1])
        return at + np.arange(len(at)), words, held, counts, classes, before


def _contexts(lookup):
    """How often each word follows each class, summed within a task as far as memory allows."""

    def summed(parts):
        words, classes, before, n = (np.concatenate(x) for x in zip(*parts))
        distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
        pair, at = np.unique(which * CLASSES + before, return_inverse=True)
        word = pair // CLASSES
        return distinct[word], classes[first][word], pair % CLASSES, np.bincount(at, n, len(pair)).astype(np.int64)

    def batch_of(parts):
        word, own, before, n = summed(parts)
        columns = [pa.array(word), pa.array(own.astype(np.int32)), pa.array(before.astype(np.int32)), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, names=["word", "class", "before", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in pieces(batches, "text", PIECE // 4):
            _, words, _, _, classes, before = lookup.value.line(batch.column("text"))
            parts.append(summed([(words, classes, before.astype(np.int64), np.ones(len(words)))]))
            if sum(len(p[0]) for p in parts) > 400_000:
                yield batch_of(parts)
                parts = []
        if parts:
            yield batch_of(parts)

    return run


def better_classes(
    owner: np.ndarray, before: np.ndarray, n: np.ndarray, classes: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """The class of each word that raises the likelihood most and by ``MOVE_COST``, all other words staying where they are.

    Word ``owner[i]`` follows class ``before[i]`` ``n[i]`` times, and
    ``table[a, b]`` counts words of class ``b`` after class ``a``.
    """
    n_classes = table.shape[1]
    rows = np.arange(len(classes))
    own = classes[owner]
    total = np.bincount(owner, n, len(classes))
    # The word leaves its class before it is tried in each.
    left = table[before]
    left[np.arange(len(owner)), own] -= n
    change = _h(left + n[:, None]) - _h(left)
    starts = np.searchsorted(owner, rows)
    gain = np.add.reduceat(change, starts, axis=0)
    sizes = np.broadcast_to(table.sum(axis=0), (len(classes), n_classes)).copy()
    sizes[rows, classes] -= total
    gain -= _h(sizes + total[:, None]) - _h(sizes)
    best = gain.argmax(axis=1)
    return np.where(gain[rows, best] > gain[rows, classes] + MOVE_COST, best, classes)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(owner, before, n)`` of the class counts of a batch of words."""
    lists = batch.column("before")
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy(), batch.column("n").flatten().to_numpy().astype(np.float64)


def _sweep(table: np.ndarray, turn: int):
    """Moves the words whose hash is even or odd, by turns, so that words which move at once seldom meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = batch.column("class").to_numpy().astype(np.int64)
            moving = (batch.column("word").to_numpy() & 1) == turn % 2
            chosen = batch.filter(pa.array(moving))
            if chosen.num_rows:
                classes[moving] = better_classes(*_flat(chosen), classes[moving], table)
            yield batch.set_column(batch.schema.get_field_index("class"), "class", pa.array(classes.astype(np.int32)))

    return run


def _table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * CLASSES)
    for batch in batches:
        owner, before, n = _flat(batch)
        total += np.bincount(before * CLASSES + batch.column("class").to_numpy()[owner], n, len(total))
    pair = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair].astype(np.int64))], names=["pair", "n"])


def class_table(words: DataFrame) -> np.ndarray:
    """How often a word of each class follows each class; a table of fixed size."""
    found = words.mapInArrow(_table, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.zeros(CLASSES * CLASSES)
    table[found["pair"].to_numpy(np.int64)] = found["n"]
    return table.reshape(CLASSES, CLASSES)


def cluster_words(texts: DataFrame, lookup: Lookup) -> DataFrame:
    """All words of the texts with their ``class``, the classes ``before`` them and how often (``n``)."""
    shared = texts.sparkSession.sparkContext.broadcast(lookup)
    counted = texts.mapInArrow(_contexts(shared), "word bigint, class int, before int, n bigint")
    # Both groupings use the one shuffle by word. No word has more rows than there are classes.
    pairs = counted.repartition("word").groupBy("word", "before").agg(F.first("class").alias("class"), F.sum("n").alias("n"))
    grouped = pairs.groupBy("word").agg(F.first("class").alias("class"), F.collect_list(F.struct("before", "n")).alias("seen"))
    words = saved(grouped.select("word", "class", F.col("seen.before").alias("before"), F.col("seen.n").alias("n")), "word-classes", "zstd")
    for turn in range(SWEEPS):
        words = saved(words.mapInArrow(_sweep(class_table(words), turn), words.schema), "word-classes", "zstd")
    return words


def move_logs(table: np.ndarray, sizes: pd.DataFrame) -> np.ndarray:
    """``logs[a, b]``: log10 probability of class ``b`` after class ``a``, over the smoothed count of all words of ``b``.

    A word of ``b`` adds the logarithm of its own count and a half. Half a
    count in each class is left for words that training never saw.
    """
    prior = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * len(table))
    smoothed = np.full(len(table), 0.5)
    smoothed[sizes["class"].to_numpy(np.int64)] += sizes["n"].to_numpy(np.float64) + 0.5 * sizes["words"].to_numpy(np.float64)
    return np.log10((table + prior) / (table.sum(axis=1, keepdims=True) + 1)) - np.log10(smoothed)


def _score(lookup, moves: np.ndarray):
    """Sums over the tokens whose counts are held, and the other words with the class before and the ending's class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            at, words, held, counts, classes, before = lookup.value.line(batch.column("text"))
            count_log = np.where(held, np.log10(counts + 0.5), 0.0)
            doc = owners(at)
            total = lambda x, of=doc: np.bincount(of, x, batch.num_rows)
            tail = np.flatnonzero(~held)
            others = pa.StructArray.from_arrays(
                [pa.array(words[tail]), pa.array(before[tail].astype(np.int32)), pa.array(classes[tail].astype(np.int32))], names=["word", "before", "ending_class"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    pa.array(np.diff(at)),
                    pa.array(total(held & (counts > 0)).astype(np.int64)),
                    pa.array(total(count_log)),
                    pa.array(total(np.where(held, moves[before, classes] + count_log, 0.0))),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(tail, at).astype(np.int32)), others),
                ],
                names=["doc_id", "row", "n_tokens", "n_held", "base", "score", "tail"],
            )

    return run


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text, learnt from the ``text`` of all ``training`` rows.

    Returns per document row ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (each
    token by its own smoothed frequency) and ``score`` (the class model). Words are
    runs of anything but ASCII white space with A-Z in lower case. A null text
    is empty and has only its end. Without training rows every token is unseen.
    """
    spark = documents.sparkSession
    bounded_batches(spark)
    texts = training.select(F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_count, "word bigint, ending int, n bigint")
    vocabulary = saved(counted.groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    ends = texts.count()
    size = vocabulary.agg(F.count("*"), F.sum("n")).first()
    n_tokens, n_distinct = (size[1] or 0) + ends, size[0] + (ends > 0)

    # The count from which on all words fit into what each task holds.
    step = F.floor(F.log2("n") * 16)
    steps = sorted((r[0], r[1]) for r in vocabulary.groupBy(step).count().collect())
    held_steps, room = [], HELD_COUNTS
    for s, n in reversed(steps):
        room -= n
        if room < 0:
            break
        held_steps.append(s)
    lowest = held_steps[-1] if held_steps else 10**6
    held = vocabulary.where(step >= lowest).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])

    own_words = np.sort(held["word"].head(OWN_SYMBOLS).to_numpy(np.int64))
    shared = spark.sparkContext.broadcast(own_words)
    found = texts.mapInArrow(_pairs(shared), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    pairs = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    classes = exchange_classes(pairs.reshape(SYMBOLS, SYMBOLS))

    # The first classes are those of the symbols; every count with them leads to better ones.
    held = pd.concat([held, pd.DataFrame({"word": [END], "ending": [0], "n": [ends]})]).sort_values("word")
    words, counts = held["word"].to_numpy(np.int64), held["n"].to_numpy(np.int64)
    symbols = np.where(words == END, 0, _symbols(words, held["ending"].to_numpy(np.int64), own_words))
    found_classes, ending_classes = classes[symbols], classes[1 + OWN_SYMBOLS :]
    for _ in range(COUNTS):
        ahead = found_classes
        clustered = cluster_words(texts, Lookup(words, counts, ahead, ending_classes))
        n = F.aggregate("n", F.lit(0).cast("bigint"), lambda a, b: a + b)
        classed = clustered.select("word", "class", n.alias("n"))
        known = classed.where((step >= lowest) | (F.col("word") == END)).toArrow().to_pandas().set_index("word")["class"]
        found_classes = known.reindex(words).fillna(0).to_numpy(np.int64)
    sizes = classed.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()
    moves = move_logs(class_table(clustered), sizes)

    lookup = spark.sparkContext.broadcast(Lookup(words, counts, found_classes, ending_classes, ahead))
    rows = spread(documents, "doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    schema = (
        "doc_id bigint, row bigint, n_tokens bigint, n_held bigint, base double, score double, "
        "tail array<struct<word:bigint,before:int,ending_class:int>>"
    )
    scored = saved(rows.mapInArrow(_score(lookup, moves), schema), "text-scores")
    moved = spark.createDataFrame([(a, b, float(x)) for (a, b), x in np.ndenumerate(moves)], "before int, class int, move double")
    tail = scored.select("row", F.inline("tail")).join(classed.where(step < lowest), "word", "left")
    tail = tail.withColumn("class", F.coalesce("class", "ending_class")).join(F.broadcast(moved), ["before", "class"])
    count_log = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    tail = tail.groupBy("row").agg(F.sum(count_log).alias("tail_log"), F.sum("move").alias("tail_moves"), F.count("n").alias("tail_known"))
    rest = F.coalesce("tail_log", F.lit(0.0))
    whole = F.lit(float(np.log10(n_tokens + 0.5 * (n_distinct + 1))))
    return scored.join(tail, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_held") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + rest + F.coalesce("tail_moves", F.lit(0.0))).alias("score"),
    )
