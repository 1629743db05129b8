"""How the words of each source differ from its language's other sources.

A language's terms are those that occur in at least a given number of its
documents. They are found by refining byte prefixes level by level: a prefix
that too few documents contain is dropped, and with it every longer term that
begins with it. Only terms whose prefixes were all kept are ever written out, so
the mass of rare terms never leaves the tasks. Prefixes are counted by hash and
may be kept in error, which costs work but loses nothing; complete terms are
counted by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.words import bounded_batches, fold_table, has_bit, key_bits, mix, owners, pieces, saved, segment_hashes, split_words
from delayscope.sources.landed import once

#: Terms are runs of ASCII letters and non-ASCII characters.
LETTERS = fold_table(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Prefix lengths in bytes grow by this factor from one level to the next. Nearly all shorter
#: prefixes are frequent, so a level below the first would read all texts and drop hardly a term.
FIRST_LEVEL, GROWTH = 6, 4
PIECE_BYTES = 4 << 20
ONE = 1_000_000_000


def _group_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row's language, and one for its language and source."""
    langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
    known = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest()) for v in langs.dictionary.to_pylist()], np.uint64)
    lang = known[langs.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    return lang, mix(lang + sources.indices.to_numpy().astype(np.uint64))


def _tally(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: where it occurs first, how often, and in how many documents; documents come in order."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    other = new.copy()
    other[1:] |= docs[1:] != docs[:-1]
    heads = np.flatnonzero(new)
    return order[heads], np.diff(np.append(heads, len(keys))), np.add.reduceat(other, heads, dtype=np.int64) if len(heads) else heads


def _refine(level: int, above: int, kept: Broadcast | None):
    """Counts terms that end within ``level`` bytes, and the prefixes of that length of longer ones.

    Terms up to ``above`` bytes were counted before; ``kept`` tells which prefixes of that length remain.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE_BYTES):
            at, hashes, folded, starts, ends = split_words(batch.column("text"), LETTERS)
            docs = owners(at)
            if kept is not None:
                lang = _group_codes(batch)[0]
                longer = np.flatnonzero(ends - starts > above)
                prefix = mix(segment_hashes(folded, starts[longer], starts[longer] + above) ^ lang[docs[longer]])
                longer = longer[has_bit(kept.value, prefix)]
                hashes, starts, ends, docs = hashes[longer], starts[longer], ends[longer], docs[longer]
            if not len(starts):
                continue
            lang, group = _group_codes(batch)
            short = ends - starts <= level
            first, n, n_docs = _tally(mix(hashes[short] ^ group[docs[short]]), docs[short])
            rows = docs[short][first]
            begin, size = starts[short][first], (ends - starts)[short][first]
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            data = folded[np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])]
            terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(rows)), batch.column("source").take(pa.array(rows)), terms,
                 pa.nulls(len(first), pa.int64()), pa.array(n_docs), pa.array(n)], names=COUNTED
            )
            long = ~short
            prefix = mix(segment_hashes(folded, starts[long], starts[long] + level) ^ lang[docs[long]])
            first, n, n_docs = _tally(prefix, docs[long])
            none = pa.nulls(len(first), pa.string())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(prefix[first].view(np.int64)), pa.array(n_docs), pa.array(n)], names=COUNTED)

    return count


COUNTED = ["lang", "source", "term", "prefix", "docs", "n"]


def frequent_terms(documents: DataFrame, least: int) -> DataFrame:
    """Terms in at least ``least`` documents of their language: lang, term and ``counts``, the occurrences per source."""
    bounded_batches(documents.sparkSession)
    schema = "lang string, source string, term string, prefix bigint, docs bigint, n bigint"
    counted, above, kept, level = None, 0, None, FIRST_LEVEL
    while True:
        partial = documents.mapInArrow(_refine(level, above, kept), schema)
        found = saved(partial.groupBy(*COUNTED[:4]).agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "term-prefixes")
        terms = found.where("term IS NOT NULL").drop("prefix")
        counted = terms if counted is None else counted.union(terms)
        prefixes = found.where(F.col("term").isNull() & (F.col("docs") >= least)).select("prefix")
        if prefixes.isEmpty():
            break
        kept, above, level = key_bits(prefixes, F.col("prefix")), level, level * GROWTH
    # Most terms are rare. They go before the others' counts are collected, which takes far longer than a sum.
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    frequent = counted.withColumn("docs", in_lang).where(F.col("docs") >= least)
    return saved(frequent.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts")), "frequent-terms")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1 on. Decimal arithmetic, which is slow, keeps that of large counts exact."""
    wide = lambda c: c.cast("decimal(38,0)")
    exact = F.call_function("div", wide(count + 1) * wide(F.lit(ONE)), wide(total + terms))
    return F.lit(1).cast("bigint") + F.when(count < 9 * ONE, F.call_function("div", (count + 1) * F.lit(ONE).cast("bigint"), total + terms)).otherwise(exact)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed shares in billionths, from 1 on, by long division: no step leaves 64 bits for totals below 9 * 10**15."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the distances of each pair of a language's sources over the terms of a batch."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary):
            own = batch.filter(pc.equal(langs.indices, code))
            counts, totals = (own.column(c).flatten().to_numpy().reshape(own.num_rows, -1) for c in ("counts", "totals"))
            p = shares(counts, totals)
            sums = np.stack([((p - q[:, None]) ** 2 // q[:, None]).sum(axis=0) for q in p.T], axis=1)
            i, j = np.indices(sums.shape, np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(i)), pa.array(i), pa.array(j), pa.array(sums.ravel())], names=["lang", "i", "j", "value"])


def source_divergence(documents: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """How far each source's term shares lie from those of the other sources of its language.

    Reads ``text``, ``lang`` and ``source``, each null read as empty. Returns
    ``lang, source, part, item, value, rank``. In part ``pair`` the item is
    another source and the value adds the distances of all terms that the
    language keeps; every pair is returned. In part ``term`` the item is a term
    that the source uses more than its language does, for the ``top`` largest
    distances. Repeated rows count as documents of their own; a source without
    terms takes part with empty counts; an empty table gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = frequent_terms(texts, least)
    used = terms.select("lang", "term", F.inline("counts"))
    in_source = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = terms.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c["n"])).alias("lang_total")
    )
    groups = saved(
        texts.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total", "terms", "lang_total")]),
        "source-groups",
    )

    # One row per language holds its sources; the result has a row for each pair of them.
    sides = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", (F.col("total") + F.col("terms")).alias("total")))).alias("sides"))
    in_sides = terms.join(sides, "lang").select(
        "lang",
        once(F.map_from_entries("counts"), lambda n: F.transform("sides.source", lambda s: F.coalesce(n[s], F.lit(0).cast("bigint")))).alias("counts"),
        F.col("sides.total").alias("totals"),
    )
    sums = in_sides.mapInArrow(_pair_sums, "lang string, i int, j int, value bigint").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    places = sides.select("lang", F.posexplode(F.transform("sides", lambda s: s["source"])).alias("i", "source"))
    others = places.select("lang", F.col("i").alias("j"), F.col("source").alias("item"))
    pairs = places.join(others, "lang").where("i <> j").join(sums, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    )

    everywhere = terms.select("lang", "term", F.explode("counts").alias("c"), F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c["n"]).alias("all"))
    shared = everywhere.select("lang", "term", "c.source", "c.n", "all").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q")
    )
    more = shared.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top))
