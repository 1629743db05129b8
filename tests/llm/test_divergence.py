"""Source divergence against a plain restatement."""

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from delayscope.llm import divergence


def restated(rows, least, top):
    docs, counts, groups = collections.Counter(), collections.Counter(), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        docs.update((lang, t) for t in set(terms))
        counts.update((lang, source, t) for t in terms)
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (own, t), n in docs.items() if own == lang and n >= least]
        sources = sorted(s for own, s in groups if own == lang)

        def shares(count):
            total = sum(map(count, kept))
            return {t: 1 + 10**9 * (count(t) + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(lambda t, s=s: counts[lang, s, t]) for s in sources}
        every = shares(lambda t: sum(counts[lang, s, t] for s in sources))
        distance = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(o, sum(distance(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, distance(own[s][t], every[t])) for t in kept if counts[lang, s, t] and own[s][t] > every[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return out


def check(spark, rows, least=3, top=5):
    given = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, source string, term int").repartition(3)
    got = [tuple(r) for r in divergence.source_divergence(given, least, top).collect()]
    assert len(got) == len(set(got)) and set(got) == restated(rows, least, top)


def test_divergence_equals_a_plain_count(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice(["a", "Be", "ñ", "lo", "京"]) for _ in range(rng.randint(1, 9))) for _ in range(150)] + ["x" * 60, "x" * 60 + "y", "X" * 3, "x" * 12]
    rows = [(rng.choice([" ", "-1", "\n"]).join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 60))), rng.choice(["aa", "bb", None]), rng.choice(["s", "t", None])) for _ in range(120)]
    rows += [(None, "aa", "s"), ("", "cc", "s"), ("12 34", "cc", "t"), rows[0], rows[0], ("word " * 30000, "bb", "u"), ("rare", "aa", "u")]
    check(spark, rows)


def test_divergence_of_an_empty_table(spark):
    check(spark, [])


def test_shares_are_exact_for_large_counts(spark):
    rng = random.Random(4)
    totals = [rng.randint(1, 10**k) for k in range(1, 16)]
    counts = [rng.randint(0, total - 1) for total in totals]
    got = divergence.shares(np.array([counts, [0] * 15]), np.array(totals)).tolist()
    assert got == [[1 + 10**9 * (c + 1) // t for c, t in zip(row, totals)] for row in (counts, [0] * 15)]
    rows = spark.createDataFrame(list(zip(counts, totals)), "n bigint, total bigint")
    share = divergence._share(rows["n"], rows["total"], F.lit(0))
    assert [r[0] for r in rows.select(share).collect()] == got[0]
